SELECT record_id, eventtime_utc, computer, activity, user_name, src, dst, query_name, url, sha256,
       if(regexp_full_match(dport, '\d{1,5}'), try_cast(dport AS usmallint), NULL)::int AS dport,
       if(regexp_full_match(bytes, '\d{1,12}'), bytes::bigint, NULL) AS byte_count
FROM log_fields
WHERE activity IN ('login_ok', 'login_failed', 'session_open', 'session_close', 'conn_allow',
                   'conn_deny', 'dns_query', 'http_get', 'file_exec')
