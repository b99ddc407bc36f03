WITH sized AS (
  SELECT id, orgc_id,
         (SELECT count(*) FROM intel_attributes
          WHERE attribute_event_id = id AND attribute_deleted IS NOT TRUE) AS attributes
  FROM intel_events
)
SELECT *, attributes / (SELECT sum(attributes) FROM sized) AS share_of_all
FROM (SELECT *, (SELECT avg(attributes) FROM sized o WHERE o.orgc_id = s.orgc_id) AS creator_mean
      FROM sized s)
WHERE attributes > creator_mean
