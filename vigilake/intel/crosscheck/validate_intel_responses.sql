WITH responses AS (
  SELECT 'feed' AS source, response_id, body, json_type(doc) = 'ARRAY' AS shaped,
         [item ->> '$.Feed.id' FOR item IN json_extract(doc, '$[*]')] AS ids
  FROM (SELECT *, try(body::json) AS doc FROM feed_responses)
  UNION ALL
  SELECT 'event', response_id, body, (doc ->> '$.Event.id') IS NOT NULL,
         [item ->> '$.id' FOR item IN json_extract(doc, '$.Event.Attribute[*]')]
  FROM (SELECT *, try(body::json) AS doc FROM event_responses)
)
SELECT source, response_id,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN shaped THEN 'ok'
            ELSE 'wrong_shape' END AS status,
       if(status = 'ok', len(ids), NULL) AS elements,
       if(status = 'ok', len([1 FOR id IN ids IF id IS NULL]), NULL) AS elements_without_id
FROM responses
