WITH RECURSIVE logins AS (
  SELECT DISTINCT src, hostip, eventtime_utc,
         src IN (SELECT trim(attribute_value, ' ') FROM live_indicators
                 WHERE attribute_to_ids AND attribute_type IN ('ip-src', 'ip-dst')) AS direct
  FROM log_fields
  WHERE activity = 'login_ok' AND src IS NOT NULL AND eventtime_utc IS NOT NULL
    AND regexp_full_match(hostip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
),
tainted AS (
  SELECT * FROM logins WHERE direct
  UNION
  SELECT l.* FROM tainted t JOIN logins l ON l.src = t.hostip AND l.eventtime_utc > t.eventtime_utc
)
SELECT hostip, eventtime_utc AS reached_at, src AS reached_from, direct
FROM tainted
QUALIFY row_number() OVER (PARTITION BY hostip ORDER BY eventtime_utc, src) = 1
