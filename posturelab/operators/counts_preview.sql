-- Top ten posture counts per user and window.
SELECT user_id, window_start_ms,
       CAST(row_number() OVER (PARTITION BY user_id, window_start_ms ORDER BY n DESC, posture_id) AS INTEGER) AS rank,
       CAST(posture_id AS INTEGER) AS posture_id, n
FROM window_counts
QUALIFY rank <= 10
