SELECT computer, processname, count(*) AS lines,
       count(DISTINCT record_id) AS record_ids, count(DISTINCT processid) AS process_ids,
       count(*) FILTER (lower(severity_level) IN ('err', 'crit', 'alert', 'emerg')) AS error_lines,
       min(eventtime_utc) AS first_event, max(eventtime_utc) AS last_event,
       avg(duration_ms) FILTER (isfinite(duration_ms) AND duration_ms >= 0) AS mean_duration_ms,
       max(duration_ms) FILTER (isfinite(duration_ms) AND duration_ms >= 0) AS max_duration_ms
FROM syslog_stored
GROUP BY computer, processname
HAVING count(*) >= 5
