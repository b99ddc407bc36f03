SELECT 'syslog_stored' AS table_name, count(*) AS row_count FROM syslog_stored
UNION ALL SELECT 'syslog_exports', count(*) FROM syslog_exports
UNION ALL SELECT 'export_files', count(*) FROM export_files
UNION ALL SELECT 'connector_files', count(*) FROM connector_files
UNION ALL SELECT 'feed_responses', count(*) FROM feed_responses
UNION ALL SELECT 'event_responses', count(*) FROM event_responses
UNION ALL SELECT 'intel_events', count(*) FROM intel_events
UNION ALL SELECT 'intel_attributes', count(*) FROM intel_attributes
UNION ALL SELECT 'intel_feeds', count(*) FROM intel_feeds
UNION ALL SELECT 'intel_orgs', count(*) FROM intel_orgs
UNION ALL SELECT 'intel_orgcs', count(*) FROM intel_orgcs
UNION ALL SELECT 'hub_messages', count(*) FROM hub_messages
