-- Every attribute of every usable response, under the stored table's names.
SELECT fetched_at, response_id, place,
       item ->> 'id' AS attribute_id,
       item ->> 'type' AS attribute_type,
       item ->> 'category' AS attribute_category,
       if(json_type(item, 'to_ids') = 'BOOLEAN', (item ->> 'to_ids')::boolean, NULL)
         AS attribute_to_ids,
       item ->> 'uuid' AS attribute_uuid,
       item ->> 'event_id' AS attribute_event_id,
       item ->> 'distribution' AS attribute_distribution,
       item ->> 'timestamp' AS attribute_timestamp,
       item ->> 'comment' AS attribute_comment,
       item ->> 'sharing_group_id' AS attribute_sharing_group_id,
       if(json_type(item, 'deleted') = 'BOOLEAN', (item ->> 'deleted')::boolean, NULL)
         AS attribute_deleted,
       if(json_type(item, 'disable_correlation') = 'BOOLEAN',
          (item ->> 'disable_correlation')::boolean, NULL) AS attribute_disable_correlation,
       item ->> 'object_id' AS attribute_object_id,
       item ->> 'object_relation' AS attribute_object_relation,
       item ->> 'first_seen' AS attribute_first_seen,
       item ->> 'last_seen' AS attribute_last_seen,
       item ->> 'value' AS attribute_value
FROM (SELECT fetched_at, response_id, unnest(range(len(items))) AS place, unnest(items) AS item
      FROM (SELECT *, event -> '$.Attribute[*]' AS items FROM usable_events))
