-- Lines and hosts by day, facility and severity, with every subtotal.
-- The cube multiplies its input by eight, so the lines are counted per host first.
WITH per_host AS (
  SELECT date(timegenerated_utc) AS log_day, facility, lower(severity_level) AS severity, computer,
         count(*) AS lines
  FROM syslog_stored
  GROUP BY ALL
)
SELECT int(grouping_id()) AS rolled_up, log_day, facility, severity,
       sum(lines) AS lines, count(DISTINCT computer) AS computers
FROM per_host
GROUP BY CUBE (log_day, facility, severity)
