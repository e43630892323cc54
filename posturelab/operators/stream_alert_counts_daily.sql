-- Arrival batch summaries and alerts per user and UTC day.
SELECT user_id,
       DATE '1970-01-01' + CAST((batch_start_ms - (((batch_start_ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS day,
       count(*) AS batches, count(*) FILTER (WHERE grade IN ('Poor', 'Very Poor')) AS alerts
FROM batch_summary GROUP BY ALL
