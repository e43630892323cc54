-- Posture id of each accepted reading.
SELECT topic, kafka_partition, kafka_offset, user_id, time_ms, posture_id FROM events
