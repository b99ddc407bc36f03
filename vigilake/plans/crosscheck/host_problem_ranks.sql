SELECT *, (row_number() OVER by_name)::int AS row_no, (rank() OVER by_count)::int AS host_rank,
       (dense_rank() OVER by_count)::int AS dense_host_rank,
       (ntile(4) OVER by_name)::int AS quartile
FROM (SELECT timegenerated_utc::date AS log_day, computer, count(*) AS problem_lines
      FROM syslog_stored
      WHERE computer IS NOT NULL AND timegenerated_utc IS NOT NULL
        AND lower(severity_level) IN ('warning', 'err', 'crit', 'alert', 'emerg')
      GROUP BY ALL)
WINDOW by_count AS (PARTITION BY log_day ORDER BY problem_lines DESC),
       by_name AS (PARTITION BY log_day ORDER BY problem_lines DESC, computer)
