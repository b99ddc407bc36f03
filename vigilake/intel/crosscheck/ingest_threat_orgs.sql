WITH candidates AS (
  SELECT 'owner' AS org_role, * FROM intel_orgs
  UNION ALL BY NAME
  SELECT 'creator' AS org_role, * FROM intel_orgcs
  UNION ALL BY NAME
  SELECT org_role, org ->> 'id' AS id, org ->> 'name' AS "name", org ->> 'uuid' AS uuid,
         if(json_type(org, 'local') = 'BOOLEAN', (org ->> 'local')::boolean, NULL) AS is_local,
         fetched_at, response_id
  FROM (SELECT *, unnest(['owner', 'creator']) AS org_role,
               unnest(json_extract(event, ['$.Org', '$.Orgc'])) AS org
        FROM usable_events)
)
SELECT org_role, id, name, uuid, is_local FROM candidates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_role, id
                           ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
