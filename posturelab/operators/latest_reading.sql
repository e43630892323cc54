-- Last reading time of each user and window.
SELECT user_id, window_start_ms, max(time_ms) AS end_time FROM events GROUP BY ALL
