WITH active AS (
  SELECT attribute_id, attribute_event_id, attribute_type AS t, attribute_value AS v
  FROM live_indicators WHERE attribute_to_ids
),
pieces AS (
  SELECT * FROM active WHERE NOT contains(t, '|')
  UNION ALL
  SELECT * REPLACE (split_part(t, '|', 1) AS t, split_part(v, '|', 1) AS v)
  FROM active WHERE contains(t, '|')
  UNION ALL
  SELECT * REPLACE (t[strpos(t, '|') + 1:] AS t, v[strpos(v, '|') + 1:] AS v)
  FROM active WHERE contains(t, '|') AND contains(v, '|')
),
cleaned AS (
  SELECT *, CASE WHEN t IN ('ip', 'ip-src', 'ip-dst') THEN 'ip'
                 WHEN t IN ('domain', 'hostname') THEN 'domain'
                 WHEN t IN ('md5', 'sha256') THEN 'hash'
                 WHEN t = 'url' THEN 'url' END AS kind,
         regexp_replace(replace(trim(v, ' '), '[.]', '.'), '^hxxp', 'http', 'i') AS clean
  FROM pieces
)
SELECT kind, if(kind = 'url', clean, lower(clean)) AS indicator,
       count(DISTINCT attribute_id) AS attributes, count(DISTINCT attribute_event_id) AS events
FROM cleaned
WHERE kind IS NOT NULL AND clean != ''
GROUP BY ALL
