-- Rejected records per arrival day and reason, with their share of the day's records.
WITH record_days AS (
    SELECT reason, CAST(epoch_us(kafka_ts) // 1000 AS BIGINT) AS ms FROM decoded
),
days AS (
    SELECT reason, DATE '1970-01-01' + CAST((ms - (((ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS day
    FROM record_days
)
SELECT day, reason, count(*) AS rejected,
       count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY day) AS total FROM days)
WHERE reason IS NOT NULL
GROUP BY day, reason
