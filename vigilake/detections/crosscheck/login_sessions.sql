WITH marks AS (
  SELECT *, row_number() OVER (PARTITION BY computer, user_name, session_no
                               ORDER BY eventtime_utc, activity DESC) AS n
  FROM (SELECT DISTINCT computer, user_name, session_no, eventtime_utc, activity
        FROM log_fields WHERE activity IN ('session_open', 'session_close'))
  WHERE COLUMNS(*) IS NOT NULL
),
opens AS (
  SELECT computer, user_name, session_no, n, eventtime_utc AS opened_at
  FROM marks WHERE activity = 'session_open'
),
closes AS (
  SELECT computer, user_name, session_no, n - 1 AS n, eventtime_utc AS closed_at
  FROM marks WHERE activity = 'session_close'
)
SELECT computer, user_name, session_no, opened_at, closed_at,
       CASE WHEN opened_at IS NULL THEN 'orphan' WHEN closed_at IS NULL THEN 'unclosed'
            ELSE 'closed' END AS status,
       (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS duration_seconds
FROM opens FULL JOIN closes USING (computer, user_name, session_no, n)
