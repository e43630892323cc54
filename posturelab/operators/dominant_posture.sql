-- Most frequent posture per user and window, lowest id on a tie.
SELECT user_id, window_start_ms, CAST(posture_id AS INTEGER) AS posture_id, n
FROM window_counts
QUALIFY row_number() OVER (PARTITION BY user_id, window_start_ms ORDER BY n DESC, posture_id) = 1
