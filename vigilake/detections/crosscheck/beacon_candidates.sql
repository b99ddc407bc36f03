WITH gaps AS (
  SELECT *, epoch(t - lag(t) OVER (PARTITION BY computer, dst ORDER BY t)) AS gap
  FROM (SELECT DISTINCT computer, dst, eventtime_utc AS t
        FROM log_fields WHERE activity = 'conn_allow')
  WHERE COLUMNS(*) IS NOT NULL
)
SELECT computer, dst, count(*) AS contacts, avg(gap) AS mean_gap_seconds,
       stddev_pop(gap) / avg(gap) AS jitter, min(t) AS first_contact, max(t) AS last_contact
FROM gaps
GROUP BY computer, dst
HAVING contacts >= 10 AND jitter < 0.1
