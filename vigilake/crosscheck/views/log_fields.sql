-- Each stored line with a number of its own, its action and its message fields.
SELECT * EXCLUDE (words), words[1] AS activity,
       nullif([w[6:] FOR w IN words IF w ^@ 'user='][1], '') AS user_name,
       nullif([w[9:] FOR w IN words IF w ^@ 'session='][1], '') AS session_no,
       nullif([w[5:] FOR w IN words IF w ^@ 'src='][1], '') AS src,
       nullif([w[5:] FOR w IN words IF w ^@ 'dst='][1], '') AS dst,
       nullif([w[7:] FOR w IN words IF w ^@ 'dport='][1], '') AS dport,
       nullif([w[7:] FOR w IN words IF w ^@ 'bytes='][1], '') AS bytes,
       nullif([w[6:] FOR w IN words IF w ^@ 'name='][1], '') AS query_name,
       nullif([w[5:] FOR w IN words IF w ^@ 'url='][1], '') AS url,
       nullif([w[6:] FOR w IN words IF w ^@ 'path='][1], '') AS path,
       nullif([w[8:] FOR w IN words IF w ^@ 'sha256='][1], '') AS sha256
FROM (SELECT *, row_number() OVER () AS line_no,
             regexp_extract_all(syslogmessage, '[^ \t\r\n]+') AS words
      FROM syslog_stored)
