SELECT partition_id, sequence_number, record_position,
       TimeGenerated AS time_generated, TenantId AS tenant_id,
       item ->> '$.Owner.objectId' AS owner_object_id, owner_email,
       item ->> '$.Owner.assignedTo' AS owner_assigned_to,
       item ->> '$.Owner.userPrincipalName' AS owner_principal_name,
       counters[1] AS alerts_count, counters[2] AS bookmarks_count, counters[3] AS comments_count,
       products, tactics, techniques
FROM stream_records
WHERE Type = 'SecurityIncident'
