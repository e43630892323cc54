-- The stored log plus new alert records whose id it lacks.
WITH new_records AS (
    SELECT sha256(concat_ws(':', user_id, start_time, end_time, posture_id)) AS notification_id,
           user_id, start_time, end_time, grade, CAST(posture_id AS VARCHAR) AS posture_id, recommendation
    FROM window_summary WHERE grade IN ('Poor', 'Very Poor')
)
SELECT notification_id, user_id, start_time, end_time, grade, posture_id, recommendation FROM notification_log
UNION ALL
SELECT * FROM new_records WHERE notification_id NOT IN (SELECT notification_id FROM notification_log)
