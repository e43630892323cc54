-- Time held per user and posture, steps over five minutes ignored.
WITH durations AS (
    SELECT user_id, posture_id,
           lead(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms, topic, kafka_partition, kafka_offset) - time_ms AS d
    FROM events
)
SELECT user_id, CAST(posture_id AS INTEGER) AS posture_id, count(*) AS readings,
       coalesce(sum(d) FILTER (WHERE d IS NOT NULL AND d <= 300000), 0)::BIGINT AS held_ms
FROM durations GROUP BY ALL
