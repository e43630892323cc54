-- One row per alert logged under several ids.
SELECT min(notification_id) AS notification_id, user_id, start_time, end_time, grade, posture_id, recommendation,
       count(*) AS copies
FROM notification_log GROUP BY user_id, start_time, end_time, grade, posture_id, recommendation
