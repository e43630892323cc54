-- Share of each posture in a user's readings of a UTC day.
WITH daily AS (
    SELECT user_id,
           DATE '1970-01-01' + CAST((time_ms - (((time_ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS day,
           posture_id
    FROM events
),
counted AS (
    SELECT user_id, day, posture_id, count(*) AS n FROM daily GROUP BY ALL
)
SELECT user_id, day, CAST(posture_id AS INTEGER) AS posture_id, n, n / sum(n) OVER (PARTITION BY user_id, day) AS share
FROM counted
