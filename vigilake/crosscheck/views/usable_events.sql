-- The event in each response that has one with an id.
SELECT response_id, fetched_at, event, event ->> 'id' AS event_id
FROM (SELECT *, try(body::json) -> '$.Event' AS event FROM event_responses)
WHERE (event ->> 'id') IS NOT NULL
