-- Each broker record once, every column unchanged.
SELECT topic, kafka_partition, kafka_offset, kafka_ts, key, value, user_id, chair_id FROM records
