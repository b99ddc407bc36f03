SELECT partition_id, sequence_number, enqueued_time,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(try(body::json), '$.records') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
            WHEN json_array_length(try(body::json), '$.records') = 0 THEN 'empty' END AS reason,
       body
FROM hub_messages
WHERE reason IS NOT NULL
