WITH later AS (
  SELECT * FROM export_lines
  WHERE export_no > (SELECT min(export_no) FROM export_lines)
  QUALIFY row_number() OVER (PARTITION BY export_no, record_id ORDER BY line_id DESC) = 1
),
loaded AS (
  SELECT * FROM export_lines WHERE export_no = (SELECT min(export_no) FROM export_lines)
  UNION ALL
  SELECT * FROM later
)
SELECT record_id, timegenerated_utc, eventtime_utc,
       nullif(computer, '') AS computer, nullif(hostip, '') AS hostip,
       nullif(facility, '') AS facility, nullif(severity_level, '') AS severity_level,
       nullif(processname, '') AS processname, processid, duration_ms,
       nullif(syslogmessage, '') AS syslogmessage
FROM loaded l
WHERE NOT EXISTS (FROM later n WHERE n.record_id = l.record_id AND n.export_no > l.export_no)
