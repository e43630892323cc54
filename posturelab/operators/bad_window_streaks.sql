-- Longest run of consecutive alerting windows per user.
WITH alerting AS (
    SELECT user_id, window_start_ms,
           window_start_ms // 120000 - row_number() OVER (PARTITION BY user_id ORDER BY window_start_ms) AS island
    FROM window_summary WHERE grade IN ('Poor', 'Very Poor')
),
runs AS (
    SELECT user_id, island, count(*) AS length, min(window_start_ms) AS run_start FROM alerting GROUP BY ALL
)
SELECT user_id,
       arg_max(length, (length, -run_start)) AS longest,
       arg_max(run_start, (length, -run_start)) AS longest_start_ms,
       sum(length)::BIGINT AS alert_windows
FROM runs GROUP BY user_id
