-- DuckDB statement of the message decode: every distinct broker record with its
-- rejection reason (null when accepted), the eight fields with defaults applied,
-- the list of defaulted fields, and the classified posture events.
-- Tables: chair_messages.
WITH records AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM chair_messages
),
bodies AS (
    SELECT *, ltrim(value, chr(32) || chr(9) || chr(10) || chr(13)) AS body_text
    FROM records
),
first_objects AS (
    -- The first complete JSON object: the shortest prefix ending in '}' that parses.
    SELECT *,
        CASE WHEN starts_with(body_text, '{') THEN
            list_filter(
                list_transform(
                    list_filter(range(1, length(body_text) + 1), lambda i: substr(body_text, i, 1) = '}'),
                    lambda i: substr(body_text, 1, i)),
                lambda p: json_valid(p))[1]
        END AS first_object
    FROM bodies
),
objects AS (
    -- Strict JSON: no NaN/Infinity tokens and no trailing commas outside strings.
    SELECT *,
        CASE WHEN first_object IS NOT NULL
              AND NOT regexp_matches(
                    regexp_replace(first_object, '"(\\.|[^"\\])*"', '""', 'g'),
                    '(NaN|Infinity|,\s*[}\]])')
        THEN first_object END AS obj
    FROM first_objects
),
pairs AS (
    SELECT o.topic, o.kafka_partition, o.kafka_offset, e.key AS k, e.type AS ty, e.id AS pos,
        json_extract_string(e.value, '$') AS txt
    FROM objects o, json_each(o.obj) e
    WHERE o.obj IS NOT NULL
),
last_pairs AS (
    SELECT *,
        ty = 'NULL' OR (ty = 'VARCHAR' AND txt = '') AS blank,
        CASE
            WHEN ty NOT IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN NULL
            WHEN regexp_full_match(txt, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN
                TRY_CAST(coalesce(nullif(nullif(nullif(regexp_extract(trim(txt), '^[+-]?\d*'), ''), '-'), '+'), '0') AS HUGEINT)
            WHEN regexp_full_match(txt, '\s*[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+\s*') THEN
                TRY_CAST(trunc(TRY_CAST(trim(txt) AS DOUBLE)) AS HUGEINT)
        END AS num
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset, k ORDER BY pos DESC) = 1
),
checked_pairs AS (
    SELECT *,
        NOT blank AND (num IS NULL OR (k = 'time' AND num NOT BETWEEN -9223372036854775808 AND 9223372036854775807)
                       OR (k <> 'time' AND num NOT BETWEEN -2147483648 AND 2147483647)) AS bad
    FROM last_pairs
),
per_record AS (
    SELECT topic, kafka_partition, kafka_offset,
        bool_or(k NOT IN ('pressure_one', 'pressure_two', 'pressure_three', 'pressure_four',
                          'distance_one', 'distance_two', 'angle', 'time')) AS unknown,
        bool_or(bad) AS any_bad,
        max(CASE WHEN k = 'pressure_one' AND NOT blank THEN num END) AS pressure_one,
        max(CASE WHEN k = 'pressure_two' AND NOT blank THEN num END) AS pressure_two,
        max(CASE WHEN k = 'pressure_three' AND NOT blank THEN num END) AS pressure_three,
        max(CASE WHEN k = 'pressure_four' AND NOT blank THEN num END) AS pressure_four,
        max(CASE WHEN k = 'distance_one' AND NOT blank THEN num END) AS distance_one,
        max(CASE WHEN k = 'distance_two' AND NOT blank THEN num END) AS distance_two,
        max(CASE WHEN k = 'angle' AND NOT blank THEN num END) AS angle,
        max(CASE WHEN k = 'time' AND NOT blank THEN num END) AS time_value
    FROM checked_pairs
    GROUP BY ALL
),
decoded AS (
    SELECT o.topic, o.kafka_partition, o.kafka_offset, o.kafka_ts, o.key, o.value, o.user_id, o.chair_id,
        CASE WHEN o.obj IS NULL THEN 'malformed'
             WHEN coalesce(p.unknown, false) THEN 'unknown_field'
             WHEN coalesce(p.any_bad, false) THEN 'bad_value' END AS reason,
        TRY_CAST(coalesce(p.pressure_one, 0) AS INTEGER) AS pressure_one,
        TRY_CAST(coalesce(p.pressure_two, 0) AS INTEGER) AS pressure_two,
        TRY_CAST(coalesce(p.pressure_three, 0) AS INTEGER) AS pressure_three,
        TRY_CAST(coalesce(p.pressure_four, 0) AS INTEGER) AS pressure_four,
        TRY_CAST(coalesce(p.distance_one, 0) AS INTEGER) AS distance_one,
        TRY_CAST(coalesce(p.distance_two, 0) AS INTEGER) AS distance_two,
        TRY_CAST(coalesce(p.angle, 0) AS INTEGER) AS angle,
        TRY_CAST(coalesce(p.time_value, 0) AS BIGINT) AS time_ms,
        list_filter(
            [CASE WHEN p.pressure_one IS NULL THEN 'pressure_one' END,
             CASE WHEN p.pressure_two IS NULL THEN 'pressure_two' END,
             CASE WHEN p.pressure_three IS NULL THEN 'pressure_three' END,
             CASE WHEN p.pressure_four IS NULL THEN 'pressure_four' END,
             CASE WHEN p.distance_one IS NULL THEN 'distance_one' END,
             CASE WHEN p.distance_two IS NULL THEN 'distance_two' END,
             CASE WHEN p.angle IS NULL THEN 'angle' END,
             CASE WHEN p.time_value IS NULL THEN 'time' END],
            lambda x: x IS NOT NULL) AS defaulted
    FROM objects o LEFT JOIN per_record p USING (topic, kafka_partition, kafka_offset)
),
readings AS (
    SELECT topic, kafka_partition, kafka_offset,
        coalesce(user_id, 1) AS user_id, coalesce(chair_id, 1) AS chair_id,
        pressure_one, pressure_two, pressure_three, pressure_four, distance_one, distance_two, angle, time_ms,
        CAST(epoch_us(kafka_ts) // 1000 AS BIGINT) AS arrival_ms, kafka_ts
    FROM decoded
    WHERE reason IS NULL
),
events AS (
    SELECT *,
        CASE
            WHEN pressure_one < 200 AND pressure_two < 200 AND pressure_three < 200 AND pressure_four < 200 THEN 8
            WHEN pressure_one > 1000 AND pressure_two > 1000 AND pressure_three > 1000 AND pressure_four > 1000
                 AND angle > 120 THEN 3
            WHEN pressure_one < 600 AND pressure_two > 1000 AND pressure_three > 1000 AND pressure_four > 1000
                 AND distance_one > 30 AND distance_two < 10 THEN 5
            WHEN pressure_one > 1000 AND pressure_four > 1000 AND pressure_two < 600 AND pressure_three < 600 THEN 7
            WHEN pressure_one < 600 AND pressure_two < 600 AND pressure_three < 600 AND pressure_four > 1000 THEN 4
            WHEN pressure_one > 1000 AND pressure_two > 1000 AND pressure_three > 1000 AND pressure_four > 1000 THEN 2
            ELSE 1
        END AS posture_id,
        time_ms - (((time_ms % 120000) + 120000) % 120000) AS window_start_ms
    FROM readings
),
catalogue(posture_id, grade, recommendation) AS (
    VALUES (1, 'Good', 'You''re doing good'),
           (2, 'Very Good', 'You''re doing good'),
           (3, 'Poor', 'Lean towards the front'),
           (4, 'Poor', 'Get into the chair more'),
           (5, 'Very Poor', 'Sit Upright'),
           (6, 'Poor', 'Get into the chair more'),
           (7, 'Very Poor', 'Sit Upright'),
           (8, 'Not Sitting', 'N/A')
),
window_counts AS (
    SELECT user_id, window_start_ms, posture_id, count(*) AS n
    FROM events GROUP BY ALL
),
window_summary AS (
    SELECT w.user_id, w.window_start_ms, t.start_time, t.end_time, w.posture_id, c.grade, c.recommendation
    FROM (
        SELECT user_id, window_start_ms, posture_id, n
        FROM window_counts
        QUALIFY row_number() OVER (PARTITION BY user_id, window_start_ms ORDER BY n DESC, posture_id) = 1
    ) w
    JOIN (SELECT user_id, window_start_ms, min(time_ms) AS start_time, max(time_ms) AS end_time
          FROM events GROUP BY ALL) t USING (user_id, window_start_ms)
    JOIN catalogue c USING (posture_id)
),
batch_events AS (
    SELECT *, arrival_ms - (((arrival_ms % 120000) + 120000) % 120000) AS batch_start_ms FROM events
),
batch_counts AS (
    SELECT user_id, batch_start_ms, posture_id, count(*) AS n FROM batch_events GROUP BY ALL
),
batch_summary AS (
    SELECT w.user_id, w.batch_start_ms, t.start_time, t.end_time, CAST(w.posture_id AS INTEGER) AS posture_id,
           c.grade, c.recommendation
    FROM (SELECT * FROM batch_counts
          QUALIFY row_number() OVER (PARTITION BY user_id, batch_start_ms ORDER BY n DESC, posture_id) = 1) w
    JOIN (SELECT user_id, batch_start_ms, min(time_ms) AS start_time, max(time_ms) AS end_time
          FROM batch_events GROUP BY ALL) t USING (user_id, batch_start_ms)
    JOIN catalogue c USING (posture_id)
),
batch_alerts AS (
    SELECT sha256(concat_ws(':', user_id, start_time, end_time, posture_id, batch_start_ms)) AS notification_id,
           user_id, batch_start_ms, start_time, end_time, grade, CAST(posture_id AS VARCHAR) AS posture_id,
           recommendation
    FROM batch_summary WHERE grade IN ('Poor', 'Very Poor')
)
