-- Readings per user, arrival batch and posture.
SELECT user_id, batch_start_ms, CAST(posture_id AS INTEGER) AS posture_id, n FROM batch_counts
