-- Push outbox rows, one per alert.
SELECT sha256(concat_ws(':', user_id, start_time, end_time, posture_id)) AS notification_id, 'push' AS channel,
       'news' AS topic,
       '{"message":{"topic":"news","notification":{"body":' || to_json(recommendation)
           || ',"title":"Correct your Posture"}}}' AS payload
FROM window_summary WHERE grade IN ('Poor', 'Very Poor')
