SELECT DISTINCT Type AS record_type, table_name FROM stream_records
