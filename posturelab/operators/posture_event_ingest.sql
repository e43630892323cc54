-- The landed events table: one row per accepted record.
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.user_id, e.chair_id, e.time_ms,
       CASE WHEN abs(e.time_ms) <= 9000000000000000 THEN timezone('UTC', make_timestamp(e.time_ms * 1000)) END AS event_time,
       e.posture_id, c.grade, c.recommendation
FROM events e JOIN catalogue c USING (posture_id)
