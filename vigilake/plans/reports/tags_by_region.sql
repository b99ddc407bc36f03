-- Indicator tags by region. Tags is text that should hold a JSON list of strings.
WITH indicators AS (
  SELECT properties['region'] AS region, Active, ThreatType, json_list(Tags) AS tags
  FROM records
  WHERE Type = 'ThreatIntelligenceIndicator'
)
SELECT region, tag,
       count(*) AS records,
       count_if(Active) AS active_records,
       array_join(sort_array(collect_set(ThreatType)), ',') AS threat_types
FROM indicators
LATERAL VIEW explode(array_distinct(transform(tags, tag -> lower(tag)))) AS tag
WHERE tag != ''
GROUP BY region, tag
