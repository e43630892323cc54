-- Alerting windows as notification records with content-derived ids.
SELECT sha256(concat_ws(':', user_id, start_time, end_time, posture_id)) AS notification_id,
       user_id, start_time, end_time, grade, CAST(posture_id AS VARCHAR) AS posture_id, recommendation
FROM window_summary WHERE grade IN ('Poor', 'Very Poor')
