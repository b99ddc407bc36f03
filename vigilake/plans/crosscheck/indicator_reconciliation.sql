WITH a AS (SELECT indicator FROM live_indicators),
b AS (
  SELECT lower(trim(field, ' ')) AS indicator
  FROM (SELECT unnest([NetworkSourceIP, DomainName, Url, FileHashValue]) AS field
        FROM stream_records WHERE Type = 'ThreatIntelligenceIndicator')
  WHERE trim(field, ' ') != ''
)
SELECT operation, indicator, count(*) AS copies
FROM (SELECT 'union_all' AS operation, * FROM (FROM a UNION ALL FROM b)
      UNION ALL SELECT 'intersect_all', * FROM (FROM a INTERSECT ALL FROM b)
      UNION ALL SELECT 'except_all', * FROM (FROM a EXCEPT ALL FROM b)
      UNION ALL SELECT 'union', * FROM (FROM a UNION FROM b)
      UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
      UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b))
GROUP BY ALL
