SELECT table_name, partition_id, count(*) AS records,
       count(*) FILTER (enqueued_time < '2024-03-15') AS first_run_records,
       count(DISTINCT sequence_number) AS messages, max(enqueued_time) AS last_enqueued
FROM stream_records
GROUP BY ALL
