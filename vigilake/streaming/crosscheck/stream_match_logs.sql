SELECT record_id, eventtime_utc, computer, address, min(TimeGenerated) AS first_report
FROM (SELECT *, unnest([src, dst]) AS address FROM log_fields)
JOIN stream_records
  ON address = trim(NetworkSourceIP, ' ')
 AND eventtime_utc BETWEEN TimeGenerated AND TimeGenerated + INTERVAL 24 HOUR
WHERE Type = 'ThreatIntelligenceIndicator' AND Active
GROUP BY ALL
