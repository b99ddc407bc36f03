SELECT partition_id, sequence_number, record_position, observable,
       count(attribute_id) AS known_attributes, count(DISTINCT attribute_event_id) AS known_events,
       min(threat_level_id) AS top_threat_level
FROM (SELECT *, lower(trim(coalesce(NetworkSourceIP, DomainName, Url, FileHashValue), ' '))
                  AS observable
      FROM stream_records WHERE Type = 'ThreatIntelligenceIndicator')
LEFT JOIN live_indicators ON indicator = observable
LEFT JOIN intel_events ON id = attribute_event_id
GROUP BY partition_id, sequence_number, delivery, record_position, observable
