SELECT computer,
       count(*) FILTER (NOT expired) AS kept_lines,
       count(*) FILTER (expired) AS archived_lines,
       min(timegenerated_utc) FILTER (NOT expired) AS oldest_kept,
       max(timegenerated_utc) FILTER (expired) AS newest_archived
FROM (SELECT *, (timegenerated_utc < '2024-03-08 12:00:00') IS TRUE AS expired FROM syslog_stored)
GROUP BY computer
