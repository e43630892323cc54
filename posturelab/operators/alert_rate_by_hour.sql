-- Windows and alerts by UTC hour of day.
SELECT CAST(((((window_start_ms - (((window_start_ms % 3600000) + 3600000) % 3600000)) // 3600000) % 24) + 24) % 24 AS INTEGER) AS hour,
       count(*) AS windows,
       count(*) FILTER (WHERE grade IN ('Poor', 'Very Poor')) AS alerts,
       count(*) FILTER (WHERE grade IN ('Poor', 'Very Poor')) / count(*) AS alert_share
FROM window_summary GROUP BY ALL
