-- Per user: events, late events and the largest arrival lag.
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE arrival_ms >= window_start_ms + 240000) AS late,
       max(arrival_ms - time_ms) AS max_lag_ms
FROM events GROUP BY user_id
