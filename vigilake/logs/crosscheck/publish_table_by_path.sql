WITH survivors AS (
  FROM export_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY export_no, record_id)
),
loaded AS (FROM syslog_stored UNION ALL BY NAME FROM survivors),
moments AS (SELECT DISTINCT export_no AS after_export FROM survivors UNION ALL SELECT NULL)
SELECT after_export, severity_level, count(*) AS lines, count(DISTINCT record_id) AS record_ids,
       sum(coalesce(length(syslogmessage), 0))::bigint AS message_chars,
       max(timegenerated_utc) AS last_generated
FROM moments, loaded
WHERE (loaded.export_no IS NULL OR loaded.export_no <= after_export)
  AND NOT EXISTS (
    FROM survivors later
    WHERE later.record_id = loaded.record_id AND later.export_no <= after_export
      AND (loaded.export_no IS NULL OR later.export_no > loaded.export_no)
  )
GROUP BY after_export, severity_level
