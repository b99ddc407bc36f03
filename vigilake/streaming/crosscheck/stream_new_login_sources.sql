SELECT user_name, src, min(eventtime_utc) AS first_login, max(eventtime_utc) AS last_login,
       first(computer ORDER BY eventtime_utc, computer NULLS LAST) AS first_computer,
       rank() OVER (PARTITION BY user_name ORDER BY min(eventtime_utc)) - 1 AS earlier_sources
FROM log_fields
WHERE activity = 'login_ok'
  AND eventtime_utc IS NOT NULL AND user_name IS NOT NULL AND src IS NOT NULL
GROUP BY user_name, src
