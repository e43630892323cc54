-- Device-broker outbox rows, one per alert, on the default broker topic.
SELECT sha256(concat_ws(':', user_id, start_time, end_time, posture_id)) AS notification_id, 'mqtt' AS channel,
       'posture-alerts' AS topic,
       '{"body":' || to_json(recommendation) || ',"title":"Correct your Posture"}' AS payload
FROM window_summary WHERE grade IN ('Poor', 'Very Poor')
