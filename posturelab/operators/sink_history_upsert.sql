-- Stored history with every arrival batch summary upserted by (user_id, start_time).
WITH latest AS (
    SELECT user_id, start_time, end_time, grade, CAST(posture_id AS VARCHAR) AS posture_id, recommendation
    FROM batch_summary
    QUALIFY row_number() OVER (PARTITION BY user_id, start_time ORDER BY batch_start_ms DESC) = 1
)
SELECT h.user_id, h.start_time, h.end_time, h.grade, h.posture_id, h.recommendation
FROM posture_history h ANTI JOIN latest n ON h.user_id = n.user_id AND h.start_time = n.start_time
UNION ALL
SELECT * FROM latest
