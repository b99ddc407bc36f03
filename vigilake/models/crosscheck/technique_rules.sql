WITH RECURSIVE incidents AS (
  SELECT list_sort(list_distinct(techniques)) AS items
  FROM stream_records
  WHERE Type = 'SecurityIncident' AND delivery = 1 AND len(list_distinct(techniques)) > 0
),
subsets (chosen, rest) AS (
  SELECT []::text[], items FROM incidents
  UNION ALL
  SELECT unnest([chosen, list_append(chosen, rest[1])]), rest[2:] FROM subsets WHERE len(rest) > 0
),
counts AS (
  SELECT chosen, count(*) AS n, (SELECT count(*) FROM incidents) AS total
  FROM subsets WHERE len(rest) = 0 GROUP BY chosen
),
rules AS (
  SELECT n, total, consequent, [item FOR item IN chosen IF item != consequent] AS given
  FROM (SELECT *, unnest(chosen) AS consequent FROM counts
        WHERE len(chosen) >= 2 AND n >= 3 AND n * 50 >= total)
)
SELECT array_to_string(given, ',') AS antecedent, consequent, r.n AS baskets,
       r.n / a.n AS confidence, r.n / a.n / (c.n / r.total) AS lift
FROM rules r JOIN counts a ON a.chosen = given JOIN counts c ON c.chosen = [consequent]
WHERE 2 * r.n >= a.n
