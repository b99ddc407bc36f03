-- Every element of every feed list.
SELECT fetched_at, response_id, place,
       feed ->> 'id' AS id, feed ->> 'name' AS "name", feed ->> 'url' AS url,
       feed ->> 'provider' AS provider, feed ->> 'source_format' AS source_format,
       if(json_type(feed, 'enabled') = 'BOOLEAN', (feed ->> 'enabled')::boolean, NULL) AS enabled,
       feed ->> 'distribution' AS distribution
FROM (SELECT fetched_at, response_id, unnest(range(len(items))) AS place,
             unnest(items) -> '$.Feed' AS feed
      FROM (SELECT *, try(body::json) -> '$[*]' AS items FROM feed_responses))
