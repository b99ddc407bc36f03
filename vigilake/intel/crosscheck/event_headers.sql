SELECT fetched_at, response_id, 0 AS "position", * EXCLUDE (fetched_at, response_id)
FROM fetched_headers
