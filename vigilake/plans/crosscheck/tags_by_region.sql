SELECT region, tag, count(*) AS records, count(*) FILTER (Active) AS active_records,
       coalesce(string_agg(DISTINCT ThreatType, ',' ORDER BY ThreatType), '') AS threat_types
FROM (SELECT properties['region'] AS region, Active, ThreatType,
             unnest(list_distinct([lower(t) FOR t IN from_json(try(Tags::json), '["text"]')]))
               AS tag
      FROM stream_records
      WHERE Type = 'ThreatIntelligenceIndicator')
WHERE tag != ''
GROUP BY region, tag
