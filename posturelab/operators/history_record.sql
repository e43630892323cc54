-- Window summaries as stored history records.
SELECT user_id, start_time, end_time, grade, CAST(posture_id AS VARCHAR) AS posture_id, recommendation FROM window_summary
