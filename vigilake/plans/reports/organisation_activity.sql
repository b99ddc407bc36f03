-- Every organisation that is stored or named by an event, with what it owns and has created.
-- Counting comes before joining, so a prolific organisation is one row in every join.
WITH event_sizes AS (
  SELECT attribute_event_id AS id, count(*) AS attributes FROM intel_attributes GROUP BY ALL
),
owned AS (
  SELECT org_id, count(*) AS events FROM intel_events WHERE org_id IS NOT NULL GROUP BY org_id
),
created AS (
  SELECT orgc_id AS org_id, count(*) AS events, sum(attributes) AS attributes
  FROM intel_events LEFT JOIN event_sizes USING (id)
  WHERE orgc_id IS NOT NULL
  GROUP BY orgc_id
)
SELECT org_id, owner_name, creator_name,
       coalesce(owned.events, 0) AS events_owned,
       coalesce(created.events, 0) AS events_created,
       coalesce(created.attributes, 0) AS attributes_created
FROM (SELECT id AS org_id, name AS owner_name FROM intel_orgs)
FULL JOIN (SELECT id AS org_id, name AS creator_name FROM intel_orgcs) USING (org_id)
FULL JOIN owned USING (org_id)
FULL JOIN created USING (org_id)
