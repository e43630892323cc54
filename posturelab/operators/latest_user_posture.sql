-- Each user's stored history row with the largest start_time.
SELECT user_id, start_time, end_time, grade, posture_id, recommendation FROM posture_history
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC) = 1
