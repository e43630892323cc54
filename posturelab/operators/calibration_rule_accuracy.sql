-- Per user: labelled rows, rows where the rules agree, and the share.
WITH rows AS (
    SELECT user_id, instructed_posture,
           coalesce(pressure_one, 0) AS p1, coalesce(pressure_two, 0) AS p2, coalesce(pressure_three, 0) AS p3,
           coalesce(pressure_four, 0) AS p4, coalesce(distance_one, 0) AS d1, coalesce(distance_two, 0) AS d2,
           coalesce(angle, 0) AS a
    FROM calibration_readings WHERE instructed_posture IS NOT NULL
),
ruled AS (
    SELECT user_id, instructed_posture, CASE
            WHEN p1 < 200 AND p2 < 200 AND p3 < 200 AND p4 < 200 THEN 8
            WHEN p1 > 1000 AND p2 > 1000 AND p3 > 1000 AND p4 > 1000 AND a > 120 THEN 3
            WHEN p1 < 600 AND p2 > 1000 AND p3 > 1000 AND p4 > 1000 AND d1 > 30 AND d2 < 10 THEN 5
            WHEN p1 > 1000 AND p4 > 1000 AND p2 < 600 AND p3 < 600 THEN 7
            WHEN p1 < 600 AND p2 < 600 AND p3 < 600 AND p4 > 1000 THEN 4
            WHEN p1 > 1000 AND p2 > 1000 AND p3 > 1000 AND p4 > 1000 THEN 2
            ELSE 1 END AS posture_id FROM rows
)
SELECT user_id, count(*) AS labelled, count(*) FILTER (WHERE posture_id = instructed_posture) AS agree,
       count(*) FILTER (WHERE posture_id = instructed_posture) / count(*) AS accuracy
FROM ruled GROUP BY user_id
