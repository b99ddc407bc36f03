SELECT response_id, feed_position, event_id,
       feed ->> 'id' AS id, feed ->> 'name' AS "name", feed ->> 'url' AS url,
       feed ->> 'provider' AS provider, feed ->> 'source_format' AS source_format,
       if(json_type(feed, 'lookup_visible') = 'BOOLEAN', (feed ->> 'lookup_visible')::boolean, NULL)
         AS lookup_visible,
       from_json(feed -> '$.event_uuids', '["text"]') AS event_uuids
FROM (SELECT response_id, event_id,
             unnest(range(len(feeds)))::int AS feed_position, unnest(feeds) AS feed
      FROM (SELECT *, event -> '$.Feed[*]' AS feeds FROM usable_events))
