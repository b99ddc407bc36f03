WITH counts AS (
  SELECT computer, timegenerated_utc::date AS log_day, count(*) AS n
  FROM syslog_stored
  WHERE computer IS NOT NULL AND timegenerated_utc IS NOT NULL
  GROUP BY ALL
),
days AS (
  SELECT computer, log_day, coalesce(n, 0) AS lines,
         median(coalesce(n, 0)) OVER (PARTITION BY computer) AS median_lines
  FROM (SELECT computer, unnest((SELECT list(DISTINCT log_day) FROM counts)) AS log_day
        FROM (SELECT DISTINCT computer FROM counts))
  LEFT JOIN counts USING (computer, log_day)
)
SELECT *, (lines - median_lines) / greatest(deviation, 1) AS score
FROM (SELECT *, median(abs(lines - median_lines)) OVER (PARTITION BY computer) AS deviation
      FROM days)
WHERE abs(score) >= 4
