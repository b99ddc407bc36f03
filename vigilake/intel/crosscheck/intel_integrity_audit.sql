SELECT 'missing_owner' AS problem, e.id AS subject_id, org_id AS detail
FROM intel_events e ANTI JOIN intel_orgs o ON o.id = org_id
UNION
SELECT 'missing_creator', e.id, orgc_id
FROM intel_events e ANTI JOIN intel_orgcs o ON o.id = orgc_id
UNION
SELECT 'missing_feed', e.id, feed
FROM (SELECT id, unnest(feed_id) AS feed FROM intel_events) e ANTI JOIN intel_feeds f ON f.id = feed
WHERE feed IS NOT NULL
UNION
SELECT 'wrong_count', id, actual
FROM (SELECT *, (SELECT count(*)::text FROM intel_attributes
                 WHERE attribute_event_id = id AND attribute_deleted IS NOT TRUE) AS actual
      FROM intel_events)
WHERE attribute_count IS DISTINCT FROM actual
UNION
SELECT 'missing_event', attribute_id, attribute_event_id
FROM intel_attributes ANTI JOIN intel_events ON id = attribute_event_id
