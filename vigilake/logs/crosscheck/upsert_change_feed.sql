WITH incoming AS (
  SELECT * FROM export_lines WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY export_no DESC, line_id DESC) = 1
),
compared AS (
  SELECT record_id, count(*) AS stored, concat_ws(',',
    max(if(i.timegenerated_utc IS DISTINCT FROM s.timegenerated_utc, 'timegenerated_utc', NULL)),
    max(if(i.eventtime_utc IS DISTINCT FROM s.eventtime_utc, 'eventtime_utc', NULL)),
    max(if(i.computer IS DISTINCT FROM s.computer, 'computer', NULL)),
    max(if(i.hostip IS DISTINCT FROM s.hostip, 'hostip', NULL)),
    max(if(i.facility IS DISTINCT FROM s.facility, 'facility', NULL)),
    max(if(i.severity_level IS DISTINCT FROM s.severity_level, 'severity_level', NULL)),
    max(if(i.processname IS DISTINCT FROM s.processname, 'processname', NULL)),
    max(if(i.processid IS DISTINCT FROM s.processid, 'processid', NULL)),
    max(if(i.duration_ms IS DISTINCT FROM s.duration_ms, 'duration_ms', NULL)),
    max(if(i.syslogmessage IS DISTINCT FROM s.syslogmessage, 'syslogmessage', NULL))) AS changed
  FROM incoming i JOIN syslog_stored s USING (record_id)
  GROUP BY record_id
)
SELECT record_id, export_no, coalesce(stored, 0) AS stored_rows,
       CASE WHEN stored IS NULL THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END
         AS change_type,
       coalesce(changed, '') AS changed_columns
FROM incoming LEFT JOIN compared USING (record_id)
