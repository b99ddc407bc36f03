-- Log volume, errors and durations per host and process.
SELECT computer, processname,
       count(*) AS lines,
       count(DISTINCT record_id) AS record_ids,
       count(DISTINCT processid) AS process_ids,
       count_if(lower(severity_level) IN ('err', 'crit', 'alert', 'emerg')) AS error_lines,
       min(eventtime_utc) AS first_event,
       max(eventtime_utc) AS last_event,
       avg(sound_duration) AS mean_duration_ms,
       max(sound_duration) AS max_duration_ms
FROM (
  -- Spark sorts NaN above infinity, so the upper bound leaves out both.
  SELECT *,
         if(duration_ms >= 0 AND duration_ms < double('inf'), duration_ms, NULL) AS sound_duration
  FROM syslog_stored
)
GROUP BY computer, processname
HAVING lines >= :min_lines
