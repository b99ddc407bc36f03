WITH merged AS (
  SELECT * FROM syslog_stored ANTI JOIN export_lines USING (record_id)
  UNION ALL BY NAME
  SELECT * FROM export_lines WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY export_no DESC, line_id DESC) = 1
  UNION ALL BY NAME
  SELECT * FROM export_lines WHERE record_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY export_no ORDER BY line_id DESC) = 1
)
SELECT timegenerated_utc::date AS log_day, lower(severity_level) AS severity,
       count(*) AS lines, count(line_id) AS export_lines
FROM merged
GROUP BY ALL
