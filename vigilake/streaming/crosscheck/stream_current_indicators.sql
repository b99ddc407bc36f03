SELECT ExternalIndicatorId AS indicator_id, TimeGenerated AS reported_at, Active AS active,
       ConfidenceScore AS confidence, ThreatType AS threat_type,
       coalesce(NetworkSourceIP, DomainName, Url, FileHashValue) AS observable,
       min(TimeGenerated) OVER (PARTITION BY ExternalIndicatorId) AS first_reported_at
FROM stream_records
WHERE Type = 'ThreatIntelligenceIndicator'
  AND ExternalIndicatorId IS NOT NULL AND TimeGenerated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ExternalIndicatorId
                           ORDER BY TimeGenerated DESC, enqueued_time DESC, partition_id DESC,
                                    sequence_number DESC, record_position DESC) = 1
