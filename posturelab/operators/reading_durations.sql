-- Time from each event to the same user's next event.
SELECT topic, kafka_partition, kafka_offset, user_id, time_ms, CAST(posture_id AS INTEGER) AS posture_id,
       lead(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms, topic, kafka_partition, kafka_offset) - time_ms AS duration_ms
FROM events
