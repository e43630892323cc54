-- Each alerting window with the start of the user's next good window and the wait.
WITH marked AS (
    SELECT user_id, window_start_ms, posture_id, grade,
           min(CASE WHEN grade IN ('Good', 'Very Good') THEN window_start_ms END)
               OVER (PARTITION BY user_id ORDER BY window_start_ms ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_ms
    FROM window_summary
)
SELECT user_id, window_start_ms, CAST(posture_id AS INTEGER) AS posture_id, grade, recovered_ms,
       recovered_ms - window_start_ms AS wait_ms
FROM marked WHERE grade IN ('Poor', 'Very Poor')
