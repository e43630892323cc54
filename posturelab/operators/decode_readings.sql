-- Accepted records as typed readings.
SELECT topic, kafka_partition, kafka_offset, user_id, chair_id,
       pressure_one, pressure_two, pressure_three, pressure_four, distance_one, distance_two, angle, time_ms
FROM readings
