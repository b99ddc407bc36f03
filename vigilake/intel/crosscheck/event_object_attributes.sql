WITH latest AS (
  SELECT event_id, event -> '$.Object[*]' AS objects FROM usable_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
objects AS (
  SELECT event_id, unnest(range(len(objects)))::int AS object_position, unnest(objects) AS holder
  FROM latest
),
items AS (
  SELECT *, unnest(range(len(items)))::int AS attribute_position, unnest(items) AS item
  FROM (SELECT *, holder -> '$.Attribute[*]' AS items FROM objects)
)
SELECT event_id, object_position, attribute_position,
       holder ->> 'id' AS object_id, holder ->> 'name' AS object_name,
       item ->> 'id' AS attribute_id, item ->> 'type' AS attribute_type,
       item ->> 'object_relation' AS attribute_object_relation, item ->> 'value' AS attribute_value,
       if(json_type(item, 'to_ids') = 'BOOLEAN', (item ->> 'to_ids')::boolean, NULL)
         AS attribute_to_ids,
       if(json_type(item, 'deleted') = 'BOOLEAN', (item ->> 'deleted')::boolean, NULL)
         AS attribute_deleted
FROM items
