-- Windows with readings of messages refused for unknown fields: names match in any case, other fields are ignored.
WITH refused AS (
    SELECT o.* FROM objects o JOIN decoded d USING (topic, kafka_partition, kafka_offset) WHERE d.reason = 'unknown_field'
),
respelled AS (
    SELECT topic, kafka_partition, kafka_offset, lower(e.key) AS k, e.type AS ty, json_extract_string(e.value, '$') AS txt
    FROM refused r, json_each(r.obj) e
    WHERE lower(e.key) IN ('pressure_one', 'pressure_two', 'pressure_three', 'pressure_four',
                           'distance_one', 'distance_two', 'angle', 'time')
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset, lower(e.key) ORDER BY e.id DESC) = 1
),
numbers AS (
    SELECT *,
        CASE
            WHEN ty = 'NULL' OR (ty = 'VARCHAR' AND txt = '') THEN 0
            WHEN ty NOT IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN NULL
            ELSE TRY_CAST(trunc(TRY_CAST(trim(txt) AS DECIMAL(38, 9))) AS HUGEINT)
        END AS num
    FROM respelled
),
fields AS (
    SELECT topic, kafka_partition, kafka_offset,
        bool_and(num IS NOT NULL AND CASE WHEN k = 'time' THEN TRY_CAST(num AS BIGINT) IS NOT NULL
                                          ELSE TRY_CAST(num AS INTEGER) IS NOT NULL END) AS good,
        map_from_entries(list((k, num))) AS f
    FROM numbers GROUP BY ALL
),
named AS (
    SELECT coalesce(r.user_id, 1) AS user_id,
        coalesce(f['pressure_one'], 0) AS p1, coalesce(f['pressure_two'], 0) AS p2, coalesce(f['pressure_three'], 0) AS p3,
        coalesce(f['pressure_four'], 0) AS p4, coalesce(f['distance_one'], 0) AS d1, coalesce(f['distance_two'], 0) AS d2,
        coalesce(f['angle'], 0) AS angle, CAST(coalesce(f['time'], 0) AS BIGINT) AS time_ms
    FROM refused r LEFT JOIN fields USING (topic, kafka_partition, kafka_offset)
    WHERE coalesce(good, true)
),
all_readings AS (
    SELECT user_id, time_ms, time_ms - (((time_ms % 120000) + 120000) % 120000) AS window_start_ms, true AS rescued,
        CASE
            WHEN greatest(p1, p2, p3, p4) < 200 THEN 8
            WHEN least(p1, p2, p3, p4) > 1000 AND angle > 120 THEN 3
            WHEN p1 < 600 AND least(p2, p3, p4) > 1000 AND d1 > 30 AND d2 < 10 THEN 5
            WHEN least(p1, p4) > 1000 AND greatest(p2, p3) < 600 THEN 7
            WHEN greatest(p1, p2, p3) < 600 AND p4 > 1000 THEN 4
            WHEN least(p1, p2, p3, p4) > 1000 THEN 2
            ELSE 1
        END AS posture_id
    FROM named
    UNION ALL
    SELECT user_id, time_ms, window_start_ms, false, posture_id FROM events
),
spans AS (
    SELECT user_id, window_start_ms,
        count(*) FILTER (rescued) AS rescued, min(time_ms) AS start_time, max(time_ms) AS end_time
    FROM all_readings GROUP BY ALL HAVING count(*) FILTER (rescued) > 0
),
winners AS (
    SELECT user_id, window_start_ms, posture_id FROM all_readings GROUP BY user_id, window_start_ms, posture_id
    QUALIFY row_number() OVER (PARTITION BY user_id, window_start_ms ORDER BY count(*) DESC, posture_id) = 1
)
SELECT user_id, window_start_ms, s.rescued, CAST(o.posture_id AS INTEGER) AS old_posture_id, s.start_time, s.end_time,
       CAST(w.posture_id AS INTEGER) AS posture_id, c.grade, c.recommendation
FROM spans s
JOIN winners w USING (user_id, window_start_ms)
JOIN catalogue c ON c.posture_id = w.posture_id
LEFT JOIN window_summary o USING (user_id, window_start_ms)
