-- Sitting sessions split by pauses over five minutes.
WITH sitting AS (
    SELECT user_id, time_ms, posture_id,
           CASE WHEN time_ms - lag(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms) <= 300000 THEN 0 ELSE 1 END AS starts
    FROM events WHERE posture_id <> 8
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time_ms ROWS UNBOUNDED PRECEDING) AS session FROM sitting
),
counts AS (
    SELECT user_id, session, posture_id, count(*) AS n FROM numbered GROUP BY ALL
),
winners AS (
    SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY user_id, session ORDER BY n DESC, posture_id) = 1
)
SELECT s.user_id, min(s.time_ms) AS session_start_ms, max(s.time_ms) AS session_end_ms, count(*) AS readings,
       CAST(any_value(w.posture_id) AS INTEGER) AS posture_id
FROM numbered s JOIN winners w USING (user_id, session)
GROUP BY s.user_id, s.session
