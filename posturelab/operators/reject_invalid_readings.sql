-- Rejected records with the first reason that applies.
SELECT topic, kafka_partition, kafka_offset, user_id, value, reason FROM decoded WHERE reason IS NOT NULL
