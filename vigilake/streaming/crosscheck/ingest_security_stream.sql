SELECT table_name, partition_id, sequence_number, enqueued_time, Action, TimeGenerated, Active,
       ConfidenceScore, Description, DomainName, ExternalIndicatorId, FileHashType, FileHashValue,
       NetworkSourceIP, SourceSystem, Tags, TenantId, ThreatType, TrafficLightProtocolLevel, Type,
       Url, owner_email, counters[1] AS alerts_count
FROM stream_records
