SELECT org AS org_id,
       (SELECT name FROM intel_orgs WHERE id = org) AS owner_name,
       (SELECT name FROM intel_orgcs WHERE id = org) AS creator_name,
       (SELECT count(*) FROM intel_events e WHERE e.org_id = org) AS events_owned,
       (SELECT count(*) FROM intel_events WHERE orgc_id = org) AS events_created,
       (SELECT count(*) FROM intel_events JOIN intel_attributes ON attribute_event_id = id
        WHERE orgc_id = org) AS attributes_created
FROM (SELECT id AS org FROM intel_orgs UNION SELECT id FROM intel_orgcs
      UNION SELECT org_id FROM intel_events UNION SELECT orgc_id FROM intel_events)
WHERE org IS NOT NULL
