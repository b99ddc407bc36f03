SELECT Type AS record_type, field_name, count(*) AS records, count(*) / total AS share_of_type,
       min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued
FROM (SELECT *, unnest(list_distinct(json_keys(item))) AS field_name
      FROM (SELECT *, count(*) OVER (PARTITION BY Type) AS total FROM stream_records))
WHERE field_name NOT IN (
  'Action', 'Active', 'AdditionalData', 'ConfidenceScore', 'Description', 'DomainName',
  'ExternalIndicatorId', 'FileHashType', 'FileHashValue', 'NetworkSourceIP', 'Owner',
  'SourceSystem', 'Tags', 'TenantId', 'ThreatType', 'TimeGenerated', 'TrafficLightProtocolLevel',
  'Type', 'Url')
GROUP BY Type, field_name, total
