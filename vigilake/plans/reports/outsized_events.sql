-- Threat events with more undeleted attributes than their creator's average event.
WITH counts AS (
  SELECT attribute_event_id AS id, count(*) AS attributes
  FROM intel_attributes
  WHERE attribute_deleted IS NOT TRUE
  GROUP BY ALL
),
sized AS (
  SELECT id, orgc_id, coalesce(attributes, 0) AS attributes
  FROM intel_events LEFT JOIN counts USING (id)
)
SELECT id, e.orgc_id, attributes, creator_mean,
       attributes / (SELECT sum(attributes) FROM sized) AS share_of_all
FROM sized e
-- Matching on the hash as well gives the join its own shuffle, in which Spark can split a hot key.
JOIN (SELECT orgc_id, avg(attributes) AS creator_mean FROM sized GROUP BY orgc_id) c
  ON e.orgc_id = c.orgc_id AND hash(e.orgc_id) = hash(c.orgc_id)
WHERE attributes > creator_mean
