-- First reading time of each user and window.
SELECT user_id, window_start_ms, min(time_ms) AS start_time FROM events GROUP BY ALL
