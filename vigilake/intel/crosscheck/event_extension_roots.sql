WITH RECURSIVE links AS (
  SELECT id, extends_uuid,
         (SELECT min(p.id) FROM intel_events p WHERE p.uuid = nullif(e.extends_uuid, '')) AS parent
  FROM intel_events e
),
tree AS (
  SELECT id, id AS root_id, 0 AS depth, if(extends_uuid != '', 'broken', 'rooted') AS status
  FROM links WHERE parent IS NULL
  UNION ALL
  SELECT links.id, root_id, depth + 1, status FROM tree JOIN links ON parent = tree.id
)
SELECT id, root_id, depth, coalesce(status, 'loop') AS status
FROM intel_events LEFT JOIN tree USING (id)
