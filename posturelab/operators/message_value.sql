-- Each broker record once with its body as stored.
SELECT topic, kafka_partition, kafka_offset, value FROM records
