SELECT src, date_trunc('hour', eventtime_utc) AS hour_start, count(*) AS attempts,
       count(DISTINCT dport) AS ports, count(DISTINCT dst) AS targets,
       CASE WHEN ports >= 20 AND targets >= 20 THEN 'both' WHEN ports >= 20 THEN 'ports'
            ELSE 'hosts' END AS scan_kind
FROM log_fields
WHERE activity = 'conn_deny' AND src IS NOT NULL AND eventtime_utc IS NOT NULL
GROUP BY src, hour_start
HAVING ports >= 20 OR targets >= 20
