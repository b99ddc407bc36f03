SELECT src, count(*) AS estimated_lines, (sum(count(*)) OVER ())::bigint AS total_lines
FROM log_fields
WHERE activity IN ('conn_deny', 'login_failed') AND src IS NOT NULL
GROUP BY src
QUALIFY estimated_lines * 500 >= total_lines
