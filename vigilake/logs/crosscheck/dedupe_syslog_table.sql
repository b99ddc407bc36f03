SELECT * EXCLUDE (n), (sum(n) OVER by_id)::bigint AS copies, count(*) OVER by_id AS versions
FROM (SELECT *, count(*) AS n FROM syslog_stored GROUP BY ALL)
WINDOW by_id AS (PARTITION BY record_id)
QUALIFY row_number() OVER (
  PARTITION BY record_id
  ORDER BY timegenerated_utc DESC, eventtime_utc DESC, computer DESC, hostip DESC, facility DESC,
           severity_level DESC, processname DESC, processid DESC, duration_ms DESC,
           syslogmessage DESC) = 1
