-- Window summaries that raise an alert.
SELECT user_id, window_start_ms, start_time, end_time, CAST(posture_id AS INTEGER) AS posture_id, grade, recommendation
FROM window_summary WHERE grade IN ('Poor', 'Very Poor')
