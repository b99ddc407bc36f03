WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS size
  FROM (SELECT DISTINCT attribute_event_id AS id, indicator FROM live_indicators)
)
SELECT a.id AS event_a, b.id AS event_b, count(*) AS shared_values,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.indicator = b.indicator AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
