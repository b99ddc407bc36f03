SELECT n // 1000 + 1 AS page, (n % 1000 + 1)::int AS row_in_page,
       timegenerated_utc, record_id, computer
FROM (SELECT *, row_number() OVER (ORDER BY timegenerated_utc DESC NULLS LAST,
                                            record_id NULLS LAST, computer NULLS LAST) - 1 AS n
      FROM syslog_stored)
