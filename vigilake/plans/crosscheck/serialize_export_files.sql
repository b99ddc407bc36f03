SELECT file_id, landed AS landed_at, landed[:10] AS landed_day,
       octet_length(content) / 1000 AS size_kb, try(decode(content)) AS content_text,
       json_object('file_name', file_name, 'landed_at', landed)::text AS origin_json
FROM (SELECT *, replace(strftime(landed_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS landed
      FROM export_files)
