-- Each table's records per tenant, and how many fall into an hour with an incident of that tenant.
WITH hours AS (
    SELECT table_name, TenantId AS tenant_id, hour_start(TimeGenerated) AS hour,
           count(*) AS records, max(TimeGenerated) AS last_generated
    FROM ({every_table})
    GROUP BY ALL
)
SELECT h.table_name, h.tenant_id, sum(h.records) AS records,
       max(h.last_generated) AS last_generated,
       sum(if(i.hour IS NULL, 0, h.records)) AS in_incident_hours
FROM hours h
LEFT JOIN hours i ON i.table_name = :incidents AND i.tenant_id = h.tenant_id AND i.hour = h.hour
GROUP BY h.table_name, h.tenant_id
