-- Readings timed ahead of arrival or far older than it, per user.
WITH kinds AS (
    SELECT user_id, time_ms,
           CASE WHEN time_ms > arrival_ms + 60000 THEN 'ahead'
                WHEN arrival_ms - time_ms > 86400000 THEN 'stale' END AS kind
    FROM events
)
SELECT user_id, kind, count(*) AS n, min(time_ms) AS min_time_ms, max(time_ms) AS max_time_ms
FROM kinds WHERE kind IS NOT NULL GROUP BY ALL
