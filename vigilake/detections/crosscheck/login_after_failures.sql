SELECT s.computer, s.src, s.user_name, login_at, count(*) AS failures,
       count(DISTINCT f.user_name) AS users_tried, min(f.eventtime_utc) AS first_failure
FROM (SELECT DISTINCT computer, src, user_name, eventtime_utc AS login_at
      FROM log_fields WHERE activity = 'login_ok') s
JOIN log_fields f
  ON f.activity = 'login_failed' AND f.computer = s.computer AND f.src = s.src
 AND f.eventtime_utc BETWEEN login_at - INTERVAL 10 MINUTE AND login_at
GROUP BY ALL
HAVING count(*) >= 5
