SELECT Type AS record_type, table_name,
       count(*) OVER (PARTITION BY table_name) > 1 AS shares_table,
       count(*) AS records, count(DISTINCT TenantId) AS tenants,
       min(TimeGenerated) AS first_generated, max(TimeGenerated) AS last_generated
FROM stream_records
GROUP BY Type, table_name
