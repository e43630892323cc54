-- Device-broker message text of each alert.
SELECT sha256(concat_ws(':', user_id, start_time, end_time, posture_id)) AS notification_id,
       '{"body":' || to_json(recommendation) || ',"title":"Correct your Posture"}' AS payload
FROM window_summary WHERE grade IN ('Poor', 'Very Poor')
