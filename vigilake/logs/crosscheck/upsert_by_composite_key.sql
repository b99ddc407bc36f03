SELECT *, NULL::int AS export_no FROM syslog_stored s
WHERE NOT EXISTS (FROM export_lines e
                  WHERE e.computer IS NOT DISTINCT FROM s.computer
                    AND e.eventtime_utc IS NOT DISTINCT FROM s.eventtime_utc
                    AND e.syslogmessage IS NOT DISTINCT FROM s.syslogmessage)
UNION ALL BY NAME
SELECT * EXCLUDE (line_id) FROM export_lines
QUALIFY row_number() OVER (PARTITION BY computer, eventtime_utc, syslogmessage
                           ORDER BY export_no DESC, line_id DESC) = 1
