-- Accepted readings with the channels named by seat role.
SELECT topic, kafka_partition, kafka_offset, user_id, time_ms,
       pressure_one AS backrest_top, pressure_two AS backrest_bottom, pressure_three AS lower_back,
       pressure_four AS seat_edge, distance_one AS distance_upper, distance_two AS distance_lower, angle
FROM readings
