WITH spans AS (
  SELECT computer, t AS silent_from,
         coalesce(lead(t) OVER w, max(t) OVER ()) AS silent_until, lead(t) OVER w IS NULL AS ongoing
  FROM (SELECT DISTINCT lower(computer) AS computer, timegenerated_utc AS t FROM syslog_stored)
  WHERE computer IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY computer ORDER BY t)
)
SELECT computer, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds, ongoing
FROM spans
WHERE silent_until > silent_from + INTERVAL 12 HOUR
