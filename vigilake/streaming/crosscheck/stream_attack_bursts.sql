WITH hostile AS (
  SELECT src, activity, eventtime_utc AS t,
         t > lag(t) OVER (PARTITION BY src ORDER BY t) + INTERVAL 30 MINUTE AS after_pause
  FROM log_fields
  WHERE activity IN ('login_failed', 'conn_deny') AND src IS NOT NULL AND eventtime_utc IS NOT NULL
)
SELECT src, min(t) AS started_at, max(t) AS ended_at,
       count(*) FILTER (activity = 'login_failed') AS failed_logins,
       count(*) FILTER (activity = 'conn_deny') AS denied_connections
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY src ORDER BY t) AS burst
      FROM hostile)
GROUP BY src, burst
