-- Dominant posture per user and hour.
WITH hourly AS (
    SELECT user_id, time_ms - (((time_ms % 3600000) + 3600000) % 3600000) AS window_start_ms, time_ms, posture_id
    FROM events
),
hour_counts AS (
    SELECT user_id, window_start_ms, posture_id, count(*) AS n FROM hourly GROUP BY ALL
),
winners AS (
    SELECT * FROM hour_counts
    QUALIFY row_number() OVER (PARTITION BY user_id, window_start_ms ORDER BY n DESC, posture_id) = 1
)
SELECT h.user_id, h.window_start_ms, min(h.time_ms) AS start_time, max(h.time_ms) AS end_time, count(*) AS readings,
       CAST(any_value(w.posture_id) AS INTEGER) AS posture_id, any_value(c.grade) AS grade
FROM hourly h JOIN winners w USING (user_id, window_start_ms) JOIN catalogue c ON c.posture_id = w.posture_id
GROUP BY h.user_id, h.window_start_ms
