WITH domains AS (
  SELECT DISTINCT regexp_replace(indicator, '\.$', '') AS listed
  FROM live_indicators
  WHERE attribute_to_ids AND attribute_type IN ('domain', 'hostname') AND indicator != '.'
),
lookups AS (
  SELECT regexp_replace(lower(query_name), '\.$', '') AS query_name, count(*) AS lookups,
         count(DISTINCT computer) AS computers, min(eventtime_utc) AS first_lookup
  FROM log_fields
  WHERE activity = 'dns_query'
  GROUP BY 1
)
SELECT query_name, arg_max(listed, length(listed)) AS listed_domain,
       lookups, computers, first_lookup
FROM lookups JOIN domains ON ends_with('.' || query_name, '.' || listed)
GROUP BY ALL
