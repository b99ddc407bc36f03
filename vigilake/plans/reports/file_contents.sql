-- Each landed file with its size, content and origin.
SELECT file_id, landed_at, date(landed_at) AS landed_day,
       CAST(length(content) AS decimal(12, 0)) / 1000 AS size_kb,
       content AS content_text,
       struct(file_name, landed_at) AS origin_json
FROM export_files
