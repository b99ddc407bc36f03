SELECT attribute_id, attribute_type, attribute_value, e.id AS event_id, info,
       (SELECT name FROM intel_orgcs c WHERE c.id = orgc_id) AS creator_name
FROM intel_attributes JOIN intel_events e ON attribute_event_id = e.id
WHERE attribute_category = 'Network activity' AND threat_level_id IN ('1', '2') AND published
