WITH lines AS (
  SELECT file_id, unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS line
  FROM (SELECT file_id, string_split(try(decode(content)), chr(10)) AS lines
        FROM export_files WHERE file_name ILIKE '%.txt')
),
matched AS (
  SELECT *, if(try_cast(m.p AS int) <= 191, m, NULL) AS h
  FROM (SELECT *, regexp_extract(line, '(?s)^<(\d{1,3})>1 ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) - - (.*)',
                                 ['p', 't', 'host', 'process', 'pid', 'message']) AS m
        FROM lines WHERE line != '')
)
SELECT file_id, line_no, h IS NOT NULL AS parsed,
       h.p::int // 8 AS facility_code, h.p::int % 8 AS severity_code,
       CASE WHEN regexp_full_match(
              h.t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(try_cast(
              regexp_replace(h.t, '(:\d\d:\d\d(\.\d+)?)$', '\1Z') AS timestamptz)))
       END AS eventtime_utc,
       nullif(h.host, '-') AS computer, nullif(h.process, '-') AS processname,
       if(regexp_full_match(h.pid, '\d{1,9}'), h.pid::int, NULL) AS processid,
       coalesce(h.message, line) AS syslogmessage
FROM matched
