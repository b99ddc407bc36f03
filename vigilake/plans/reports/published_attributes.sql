-- Attributes of one category in published events of the chosen threat levels.
SELECT a.attribute_id, a.attribute_type, a.attribute_value,
       e.id AS event_id, e.info, c.name AS creator_name
FROM intel_events e
LEFT JOIN intel_orgcs c ON c.id = e.orgc_id
JOIN intel_attributes a ON a.attribute_event_id = e.id
WHERE a.attribute_category = :category
  AND array_contains(:levels, e.threat_level_id)
  AND e.published
