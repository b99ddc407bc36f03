SELECT DISTINCT partition_id, sequence_number, message_offset, enqueued_time, body
FROM hub_messages
