-- Each user's most recent arrival batch summary.
SELECT user_id, batch_start_ms, start_time, end_time, posture_id, grade
FROM batch_summary
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_start_ms DESC) = 1
