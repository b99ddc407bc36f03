SELECT src, count(*) AS failures, max(eventtime_utc) AS last_failure
FROM log_fields f
WHERE activity = 'login_failed'
  AND src IN (SELECT src FROM log_fields WHERE activity = 'conn_deny')
  AND NOT EXISTS (FROM log_fields o WHERE o.activity = 'login_ok' AND o.src = f.src)
  AND NOT EXISTS (FROM intel_attributes WHERE trim(attribute_value, ' ') = f.src)
GROUP BY src
