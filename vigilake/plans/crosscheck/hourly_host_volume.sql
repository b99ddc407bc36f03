SELECT *, lag(lines) OVER w AS previous_lines, lead(lines) OVER w AS next_lines,
       (sum(lines) OVER w)::bigint AS running_lines,
       avg(lines) OVER (w ROWS 2 PRECEDING) AS mean_last_3,
       (sum(lines) OVER (w RANGE INTERVAL 23 HOUR PRECEDING))::bigint AS lines_24h
FROM (SELECT computer, date_trunc('hour', timegenerated_utc) AS hour_start, count(*) AS lines
      FROM syslog_stored
      WHERE computer IS NOT NULL AND timegenerated_utc IS NOT NULL
      GROUP BY ALL)
WINDOW w AS (PARTITION BY computer ORDER BY hour_start)
