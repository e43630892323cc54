-- Windows where the stored history and the alert log disagree.
WITH h AS (
    SELECT user_id, start_time, end_time, posture_id, 1 AS in_history,
           CASE WHEN grade IN ('Poor', 'Very Poor') THEN 1 ELSE 0 END AS bad, 0 AS log_rows
    FROM posture_history
),
n AS (
    SELECT user_id, start_time, end_time, posture_id, 0, 0, 1 FROM notification_log
),
w AS (
    SELECT user_id, start_time, end_time, posture_id,
           max(in_history) AS in_history, max(bad) AS bad, sum(log_rows)::BIGINT AS alerts
    FROM (SELECT * FROM h UNION ALL SELECT * FROM n) GROUP BY ALL
)
SELECT user_id, start_time, end_time, posture_id,
       CASE WHEN in_history = 1 AND bad = 1 AND alerts = 0 THEN 'missing_alert'
            WHEN in_history = 0 AND alerts > 0 THEN 'orphan_alert'
            WHEN in_history = 1 AND alerts >= 2 THEN 'repeated_alert' END AS issue,
       alerts
FROM w WHERE issue IS NOT NULL
