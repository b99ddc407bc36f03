WITH refreshed AS (
  SELECT * FROM fetched_attributes WHERE attribute_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY attribute_id
                             ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
),
fresh AS (
  SELECT lower(trim(attribute_value, ' ')) AS indicator
  FROM refreshed WHERE attribute_to_ids AND attribute_deleted IS NOT TRUE
  EXCEPT
  SELECT indicator FROM live_indicators WHERE attribute_to_ids
)
SELECT indicator, computer, count(*) AS lines,
       min(eventtime_utc) AS first_seen, max(eventtime_utc) AS last_seen
FROM log_observables JOIN fresh USING (indicator)
GROUP BY ALL
