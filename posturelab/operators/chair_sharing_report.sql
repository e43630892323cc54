-- Chairs whose records carry two or more users.
SELECT chair_id, count(DISTINCT user_id) AS users, count(*) AS records,
       min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival
FROM records WHERE chair_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY chair_id HAVING count(DISTINCT user_id) >= 2
