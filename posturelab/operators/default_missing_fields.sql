-- Accepted records with absent, null or empty fields.
SELECT topic, kafka_partition, kafka_offset, defaulted, time_ms
FROM decoded WHERE reason IS NULL AND len(defaulted) > 0
