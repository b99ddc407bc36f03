WITH weeks AS (
  SELECT TenantId AS tenant_id, lower(owner_email) AS owner_email,
         date_trunc('week', TimeGenerated)::date AS week_start, count(*) AS records,
         sum(coalesce(counters[1], 0))::bigint AS alerts,
         sum(coalesce(counters[2], 0))::bigint AS bookmarks,
         sum(coalesce(counters[3], 0))::bigint AS "comments",
         flatten(list(list_distinct(tactics))) AS listed
  FROM stream_records
  WHERE Type = 'SecurityIncident' AND TimeGenerated IS NOT NULL AND delivery = 1
  GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (listed),
       (SELECT tactic FROM unnest(listed) AS t (tactic)
        GROUP BY tactic ORDER BY count(*) DESC, tactic LIMIT 1) AS top_tactic
FROM weeks
