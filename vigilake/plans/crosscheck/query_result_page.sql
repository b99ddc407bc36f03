SELECT row_number() OVER (ORDER BY TimeGenerated DESC NULLS LAST, enqueued_time, partition_id,
                                   sequence_number, record_position) AS row_no,
       partition_id, sequence_number, Type AS record_type,
       replace(strftime(TimeGenerated, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_generated,
       tactics,
       if(json_type(item, 'Owner') = 'OBJECT',
          to_json(from_json(item -> 'Owner', '{"objectId": "text", "email": "text",
                            "assignedTo": "text", "userPrincipalName": "text"}'))::text,
          NULL) AS owner_json,
       to_json(properties)::text AS properties_json
FROM stream_records
QUALIFY row_no BETWEEN 201 AND 300
