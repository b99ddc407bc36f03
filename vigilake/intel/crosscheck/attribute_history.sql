WITH observations AS (
  SELECT *, to_json((attribute_value, attribute_to_ids, attribute_deleted))::text AS state
  FROM fetched_attributes
  WHERE attribute_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY attribute_id, response_id ORDER BY place DESC) = 1
),
marked AS (
  SELECT *, state IS DISTINCT FROM lag(state) OVER (
              PARTITION BY attribute_id ORDER BY fetched_at, response_id) AS changed
  FROM observations
),
numbered AS (
  SELECT *, (sum(changed::int) OVER (PARTITION BY attribute_id
                                     ORDER BY fetched_at, response_id))::int AS version_no
  FROM marked
)
SELECT attribute_id, version_no, attribute_value, attribute_to_ids, attribute_deleted,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY attribute_id ORDER BY version_no) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY attribute_id, version_no, attribute_value, attribute_to_ids, attribute_deleted
