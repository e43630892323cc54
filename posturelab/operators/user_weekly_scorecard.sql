-- Per user and ISO week (Monday, UTC): readings, sitting and good readings, windows and alerting windows.
WITH weekly AS (
    SELECT e.user_id,
           DATE '1970-01-01' + CAST(((e.window_start_ms - (((e.window_start_ms % 86400000) + 86400000) % 86400000)) // 86400000)
               - ((((e.window_start_ms - (((e.window_start_ms % 86400000) + 86400000) % 86400000)) // 86400000) + 3) % 7 + 7) % 7 AS INTEGER) AS week_start,
           e.posture_id, e.window_start_ms
    FROM events e
),
per_week AS (
    SELECT user_id, week_start, count(*) AS readings,
           count(*) FILTER (WHERE posture_id <> 8) AS sitting_readings,
           count(*) FILTER (WHERE posture_id IN (1, 2)) AS good_readings
    FROM weekly GROUP BY ALL
),
windows AS (
    SELECT user_id,
           DATE '1970-01-01' + CAST(((window_start_ms - (((window_start_ms % 86400000) + 86400000) % 86400000)) // 86400000)
               - ((((window_start_ms - (((window_start_ms % 86400000) + 86400000) % 86400000)) // 86400000) + 3) % 7 + 7) % 7 AS INTEGER) AS week_start,
           count(*) AS windows,
           count(*) FILTER (WHERE grade IN ('Poor', 'Very Poor')) AS alert_windows
    FROM window_summary GROUP BY ALL
)
SELECT p.user_id, p.week_start, p.readings, p.sitting_readings, p.good_readings,
       CASE WHEN p.sitting_readings > 0 THEN p.good_readings / p.sitting_readings END AS good_share,
       w.windows, w.alert_windows
FROM per_week p JOIN windows w USING (user_id, week_start)
