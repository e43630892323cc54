-- Grade and recommendation of each accepted reading.
SELECT e.topic, e.kafka_partition, e.kafka_offset, e.posture_id, c.grade, c.recommendation
FROM events e JOIN catalogue c USING (posture_id)
