WITH RECURSIVE links AS (
  SELECT DISTINCT a.id, b.id AS other
  FROM correlating_values a JOIN correlating_values b USING (indicator)
),
reach (origin, id) AS (
  SELECT id, id FROM intel_events
  UNION
  SELECT origin, other FROM reach JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS campaign_id, count(*) OVER (PARTITION BY min(origin)) AS campaign_events
FROM reach
GROUP BY id
