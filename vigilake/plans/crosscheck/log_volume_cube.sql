SELECT grouping(log_day, facility, severity)::int AS rolled_up, log_day, facility, severity,
       count(*) AS lines, count(DISTINCT computer) AS computers
FROM (SELECT *, timegenerated_utc::date AS log_day, lower(severity_level) AS severity
      FROM syslog_stored)
GROUP BY CUBE (log_day, facility, severity)
HAVING count(*) > 0
