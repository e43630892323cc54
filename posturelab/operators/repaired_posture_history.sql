-- Window summaries after three repairs: messages sent again within a minute, wrong clocks, missing users.
WITH arrivals AS (
    SELECT *, CAST(epoch_us(kafka_ts) // 1000 AS BIGINT) AS arrival_ms,
        lag(epoch_us(kafka_ts)) OVER (PARTITION BY key, value, user_id, chair_id
                                      ORDER BY kafka_ts, topic, kafka_partition, kafka_offset) AS previous_us
    FROM decoded WHERE reason IS NULL
),
timed AS (
    SELECT topic, kafka_partition, kafka_offset, user_id, chair_id,
        CASE WHEN time_ms BETWEEN arrival_ms - 86400000 AND arrival_ms + 60000 THEN time_ms
             WHEN time_ms::HUGEINT * 1000 BETWEEN arrival_ms - 86400000 AND arrival_ms + 60000 THEN time_ms * 1000
             ELSE arrival_ms END AS time_ms
    FROM arrivals WHERE previous_us IS NULL OR epoch_us(kafka_ts) - previous_us > 60000000
),
nearest AS (
    SELECT l.topic, l.kafka_partition, l.kafka_offset, w.user_id
    FROM timed l JOIN timed w ON l.chair_id = w.chair_id AND abs(l.time_ms - w.time_ms) <= 300000
    WHERE l.user_id IS NULL AND w.user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.topic, l.kafka_partition, l.kafka_offset
                               ORDER BY abs(l.time_ms - w.time_ms), w.time_ms, w.user_id) = 1
),
repaired AS (
    SELECT coalesce(t.user_id, n.user_id, 1) AS user_id, t.time_ms, e.posture_id,
        t.time_ms - (((t.time_ms % 120000) + 120000) % 120000) AS window_start_ms
    FROM timed t JOIN events e USING (topic, kafka_partition, kafka_offset)
    LEFT JOIN nearest n USING (topic, kafka_partition, kafka_offset)
),
winners AS (
    SELECT user_id, window_start_ms, posture_id FROM repaired GROUP BY user_id, window_start_ms, posture_id
    QUALIFY row_number() OVER (PARTITION BY user_id, window_start_ms ORDER BY count(*) DESC, posture_id) = 1
),
spans AS (
    SELECT user_id, window_start_ms, min(time_ms) AS start_time, max(time_ms) AS end_time, count(*) AS readings
    FROM repaired GROUP BY ALL
)
SELECT user_id, window_start_ms, start_time, end_time, readings, CAST(posture_id AS INTEGER) AS posture_id, grade, recommendation
FROM spans JOIN winners USING (user_id, window_start_ms) JOIN catalogue USING (posture_id)
