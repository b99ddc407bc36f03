SELECT * FROM syslog_stored ANTI JOIN export_lines USING (record_id)
UNION ALL BY NAME
SELECT * EXCLUDE (line_id) FROM export_lines WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY export_no DESC, line_id DESC) = 1
