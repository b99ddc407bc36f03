SELECT record_id, eventtime_utc, computer, dst, TimeGenerated AS reported_at,
       ExternalIndicatorId AS indicator_id, Active AS active, ConfidenceScore AS confidence
FROM log_fields
JOIN stream_records ON trim(NetworkSourceIP, ' ') = dst AND TimeGenerated <= eventtime_utc
WHERE activity = 'conn_allow' AND Type = 'ThreatIntelligenceIndicator'
QUALIFY row_number() OVER (PARTITION BY line_no
                           ORDER BY TimeGenerated DESC, enqueued_time DESC, partition_id DESC,
                                    sequence_number DESC, record_position DESC) = 1
