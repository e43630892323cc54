-- Windows per user and UTC day by outcome.
SELECT user_id,
       DATE '1970-01-01' + CAST((window_start_ms - (((window_start_ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS day,
       count(*) AS windows,
       count(*) FILTER (WHERE grade IN ('Good', 'Very Good')) AS good,
       count(*) FILTER (WHERE grade IN ('Poor', 'Very Poor')) AS alerts,
       count(*) FILTER (WHERE grade = 'Not Sitting') AS not_sitting
FROM window_summary GROUP BY ALL
