SELECT line_id, export_no, record_id AS Record_Id, timegenerated_utc AS TimeGenerated_UTC,
       eventtime_utc AS EventTime_UTC, computer AS Computer, hostip AS HostIP, facility AS Facility,
       severity_level AS Severity_Level, processname AS ProcessName, processid AS ProcessID,
       duration_ms AS Duration_ms, syslogmessage AS SyslogMessage
FROM export_lines
