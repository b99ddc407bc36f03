SELECT src, time_bucket(INTERVAL 5 MINUTE, eventtime_utc) - to_minutes(back) AS window_start,
       count(*) AS failures, count(DISTINCT user_name) AS users,
       count(DISTINCT computer) AS computers
FROM (SELECT *, unnest([0, 5]) AS back FROM log_fields)
WHERE activity = 'login_failed' AND src IS NOT NULL AND eventtime_utc IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
