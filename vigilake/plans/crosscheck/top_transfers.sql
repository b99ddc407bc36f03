SELECT (row_number() OVER (ORDER BY total_bytes DESC NULLS LAST, computer NULLS LAST, dst))::int
         AS row_no, *
FROM (SELECT computer, dst, count(*) AS connections,
             sum(if(regexp_full_match(bytes, '\d{1,12}'), bytes::bigint, NULL))::bigint
               AS total_bytes
      FROM log_fields
      WHERE activity = 'conn_allow' AND dst IS NOT NULL
      GROUP BY ALL)
QUALIFY row_no <= 100
