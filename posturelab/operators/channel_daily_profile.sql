-- Per user and UTC reading day: readings and channel means.
SELECT user_id,
       DATE '1970-01-01' + CAST((time_ms - (((time_ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS day,
       count(*) AS readings,
       avg(pressure_one) AS avg_pressure_one, avg(pressure_two) AS avg_pressure_two,
       avg(pressure_three) AS avg_pressure_three, avg(pressure_four) AS avg_pressure_four,
       avg(distance_one) AS avg_distance_one, avg(distance_two) AS avg_distance_two, avg(angle) AS avg_angle
FROM readings GROUP BY ALL
