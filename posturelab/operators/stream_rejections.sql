-- Rejected records with arrival time and reason.
SELECT topic, kafka_partition, kafka_offset, kafka_ts, user_id, value, reason FROM decoded WHERE reason IS NOT NULL
