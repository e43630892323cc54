-- Readings per user, two-minute window and posture.
SELECT user_id, window_start_ms, CAST(posture_id AS INTEGER) AS posture_id, n FROM window_counts
