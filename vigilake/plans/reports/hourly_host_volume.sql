-- Each host's hourly volume with neighbouring, running and moving figures.
-- The windows see one row per hour, however many lines a host writes.
WITH hours AS (
  SELECT computer, hour_start, count(*) AS lines
  FROM (SELECT computer, hour_start(timegenerated_utc) AS hour_start
        FROM syslog_stored
        WHERE computer IS NOT NULL AND timegenerated_utc IS NOT NULL)
  GROUP BY ALL
)
SELECT computer, hour_start, lines,
       lag(lines) OVER in_order AS previous_lines,
       lead(lines) OVER in_order AS next_lines,
       sum(lines) OVER in_order AS running_lines,
       avg(lines) OVER last_three AS mean_last_3,
       sum(lines) OVER last_day AS lines_24h
FROM hours
WINDOW in_order AS (PARTITION BY computer ORDER BY hour_start),
       last_three AS (PARTITION BY computer ORDER BY hour_start ROWS 2 PRECEDING),
       last_day AS (PARTITION BY computer ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
