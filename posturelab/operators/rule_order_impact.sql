-- Windows whose most frequent posture changes if readings of the mid-seat rule get id 6 instead of 4.
WITH both_orders AS (
    SELECT e.*, CASE WHEN e.posture_id = 4 AND distance_one > 50 AND distance_two < 30 THEN 6 ELSE e.posture_id END AS new_id
    FROM events e
),
new_counts AS (
    SELECT user_id, window_start_ms, new_id, count(*) AS n FROM both_orders GROUP BY ALL
),
new_winners AS (
    SELECT * FROM new_counts
    QUALIFY row_number() OVER (PARTITION BY user_id, window_start_ms ORDER BY n DESC, new_id) = 1
),
totals AS (
    SELECT user_id, window_start_ms, count(*) AS readings, count(*) FILTER (new_id = 4) AS on_edge,
           count(*) FILTER (new_id = 6) AS mid_seat
    FROM both_orders GROUP BY ALL
)
SELECT user_id, window_start_ms, t.readings, t.on_edge, t.mid_seat, CAST(n.new_id AS INTEGER) AS new_posture_id,
       c.grade IN ('Poor', 'Very Poor') AS new_alert
FROM totals t
JOIN new_winners n USING (user_id, window_start_ms)
JOIN window_summary w USING (user_id, window_start_ms)
JOIN catalogue c ON c.posture_id = n.new_id
WHERE n.new_id <> w.posture_id
