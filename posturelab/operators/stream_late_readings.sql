-- Readings arriving at least one window plus two minutes after their window start.
SELECT topic, kafka_partition, kafka_offset, user_id, time_ms, arrival_ms, arrival_ms - time_ms AS lag_ms
FROM events WHERE arrival_ms >= window_start_ms + 240000
