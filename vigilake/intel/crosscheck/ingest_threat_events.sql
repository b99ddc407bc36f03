SELECT * FROM intel_events ANTI JOIN fetched_headers USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at, response_id) FROM fetched_headers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
