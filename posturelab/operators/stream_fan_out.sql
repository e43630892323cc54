-- Push and device-broker outbox rows of the alerting arrival batches.
SELECT notification_id, 'push' AS channel, 'news' AS topic,
       '{"message":{"topic":"news","notification":{"body":' || to_json(recommendation)
           || ',"title":"Correct your Posture"}}}' AS payload
FROM batch_alerts
UNION ALL
SELECT notification_id, 'mqtt' AS channel, 'posture-alerts' AS topic,
       '{"body":' || to_json(recommendation) || ',"title":"Correct your Posture"}' AS payload
FROM batch_alerts
