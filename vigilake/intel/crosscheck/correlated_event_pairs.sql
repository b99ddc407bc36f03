SELECT a.id AS event_a, b.id AS event_b, count(*) AS shared_values,
       coalesce(a.orgc_id = b.orgc_id, false) AS same_creator
FROM correlating_values a JOIN correlating_values b ON a.indicator = b.indicator AND a.id < b.id
GROUP BY ALL
HAVING count(*) >= 2
