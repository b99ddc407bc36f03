SELECT table_name, TenantId AS tenant_id, count(*) AS records, max(TimeGenerated) AS last_generated,
       count(*) FILTER (WHERE EXISTS (
         FROM stream_records i
         WHERE i.table_name = 'SecurityIncident' AND i.TenantId = r.TenantId
           AND date_trunc('hour', i.TimeGenerated) = date_trunc('hour', r.TimeGenerated)
       )) AS in_incident_hours
FROM stream_records r
GROUP BY table_name, TenantId
