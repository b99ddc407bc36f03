SELECT * FROM intel_attributes ANTI JOIN fetched_attributes USING (attribute_id)
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at, response_id, place) FROM fetched_attributes
WHERE attribute_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY attribute_id
                           ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
