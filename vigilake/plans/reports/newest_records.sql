-- All stream records, newest first. Arrival order settles ties, so that pages are stable.
SELECT partition_id, sequence_number, Type AS record_type, TimeGenerated AS time_generated,
       AdditionalData.tactics, Owner AS owner_json, properties AS properties_json
FROM records
ORDER BY TimeGenerated DESC NULLS LAST,
         enqueued_time, partition_id, sequence_number, record_position;
