-- Identical bodies from one device and user at different offsets.
SELECT key, user_id, chair_id, value, count(*) AS records, min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival
FROM records WHERE value IS NOT NULL GROUP BY key, user_id, chair_id, value HAVING count(*) > 1
