SELECT * FROM intel_feeds ANTI JOIN fetched_feeds USING (id)
UNION ALL
SELECT * EXCLUDE (fetched_at, response_id, place) FROM fetched_feeds
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
