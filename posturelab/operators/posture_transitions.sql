-- Dominant-posture changes between a user's adjacent windows.
SELECT a.user_id, CAST(a.posture_id AS INTEGER) AS from_posture, CAST(b.posture_id AS INTEGER) AS to_posture, count(*) AS n
FROM window_summary a JOIN window_summary b ON a.user_id = b.user_id AND b.window_start_ms = a.window_start_ms + 120000
GROUP BY ALL
