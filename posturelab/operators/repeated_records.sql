-- Record positions exported more than once.
SELECT topic, kafka_partition, kafka_offset, count(*) AS copies
FROM chair_messages GROUP BY ALL HAVING count(*) > 1
