-- The stored and the streamed indicator values under each set operation, with and without ALL.
-- All six follow from how often either side holds a value, so one shuffle replaces six.
WITH sides AS (
  SELECT attribute_value AS value, true AS is_stored
  FROM intel_attributes
  WHERE attribute_deleted IS NOT TRUE
  UNION ALL
  SELECT explode(array(NetworkSourceIP, DomainName, Url, FileHashValue)), false
  FROM records
  WHERE Type = 'ThreatIntelligenceIndicator'
),
counts AS (
  SELECT indicator, count_if(is_stored) AS stored, count_if(NOT is_stored) AS streamed
  FROM (SELECT canonical(value) AS indicator, is_stored FROM sides WHERE trim(value) != '')
  GROUP BY indicator
)
SELECT operation, indicator, copies
FROM counts
LATERAL VIEW stack(6,
  'union_all', stored + streamed,
  'intersect_all', least(stored, streamed),
  'except_all', stored - streamed,
  'union', 1L,
  'intersect', bigint(stored > 0 AND streamed > 0),
  'except', bigint(streamed = 0)
) AS operation, copies
WHERE copies > 0
