-- Export lines with their times in UTC.
SELECT line_id, export_no, record_id, times[1] AS timegenerated_utc, times[2] AS eventtime_utc,
       computer, hostip, facility, severity_level, processname, processid, duration_ms,
       syslogmessage
FROM (SELECT *, [
        CASE WHEN regexp_full_match(
                    t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
             THEN make_timestamp(epoch_us(try_cast(
                    if(regexp_matches(t, '(Z|[+-]\d\d:\d\d)$'), t, t || '+04:00') AS timestamptz)))
        END FOR t IN [timegenerated_local, eventtime_local]] AS times
      FROM syslog_exports)
