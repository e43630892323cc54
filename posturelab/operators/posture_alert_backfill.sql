-- Stored history merged with recomputed window summaries (a summary replaces its key).
WITH new_history AS (
    SELECT user_id, start_time, end_time, grade, CAST(posture_id AS VARCHAR) AS posture_id, recommendation
    FROM window_summary
)
SELECT h.user_id, h.start_time, h.end_time, h.grade, h.posture_id, h.recommendation
FROM posture_history h ANTI JOIN new_history n ON h.user_id = n.user_id AND h.start_time = n.start_time
UNION ALL
SELECT * FROM new_history
