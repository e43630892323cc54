-- Accepted records without a user, each with the nearest witness on the same chair within five minutes.
WITH stored AS (
    SELECT topic, kafka_partition, kafka_offset, user_id, chair_id, time_ms FROM decoded WHERE reason IS NULL
),
witnesses AS (
    SELECT l.topic, l.kafka_partition, l.kafka_offset, w.user_id,
           abs(l.time_ms::HUGEINT - w.time_ms) AS gap_ms
    FROM stored l JOIN stored w ON l.chair_id = w.chair_id AND abs(l.time_ms::HUGEINT - w.time_ms) <= 300000
    WHERE l.user_id IS NULL AND w.user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.topic, l.kafka_partition, l.kafka_offset
                               ORDER BY abs(l.time_ms::HUGEINT - w.time_ms), w.time_ms, w.user_id) = 1
)
SELECT s.topic, s.kafka_partition, s.kafka_offset, s.chair_id, s.time_ms,
       coalesce(w.user_id, 1) AS recovered_user_id, CAST(w.gap_ms AS BIGINT) AS gap_ms
FROM stored s LEFT JOIN witnesses w USING (topic, kafka_partition, kafka_offset)
WHERE s.user_id IS NULL
