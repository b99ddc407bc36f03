WITH indicators AS (
  SELECT attribute_id, trim(attribute_value, ' ') AS address,
         ends[1] AS valid_from, ends[2] AS valid_to
  FROM (SELECT *, [
          CASE WHEN regexp_full_match(t,
                 '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
               THEN make_timestamp(epoch_us(try_cast(
                 regexp_replace(t, '(:\d\d:\d\d(\.\d+)?)$', '\1Z') AS timestamptz)))
          END FOR t IN [attribute_first_seen, attribute_last_seen]] AS ends
        FROM intel_attributes)
  WHERE attribute_type IN ('ip-src', 'ip-dst') AND coalesce(ends[1], ends[2]) IS NOT NULL
),
mentions AS (
  SELECT unnest(list_distinct([src, dst])) AS address, computer, eventtime_utc AS t FROM log_fields
)
SELECT attribute_id, valid_from, valid_to, count(t) AS lines, count(DISTINCT computer) AS computers
FROM indicators i
LEFT JOIN mentions m
  ON m.address = i.address AND t BETWEEN coalesce(valid_from, t) AND coalesce(valid_to, t)
GROUP BY ALL
