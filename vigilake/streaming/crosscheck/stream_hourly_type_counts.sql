SELECT date_trunc('hour', TimeGenerated) AS hour_start, Type AS record_type, count(*) AS records,
       count(*) FILTER (enqueued_time > TimeGenerated + INTERVAL 1 HOUR) AS late_records,
       avg(ConfidenceScore) AS mean_confidence
FROM stream_records
WHERE TimeGenerated IS NOT NULL
GROUP BY ALL
