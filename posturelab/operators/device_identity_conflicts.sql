-- Device keys reported under two or more users.
SELECT key, count(DISTINCT user_id) AS users, count(*) AS records
FROM records WHERE key IS NOT NULL AND user_id IS NOT NULL
GROUP BY key HAVING count(DISTINCT user_id) >= 2
