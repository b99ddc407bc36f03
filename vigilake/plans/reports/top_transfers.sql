-- The host and destination pairs that moved the most bytes.
WITH connections AS (
  SELECT computer,
         message_field(syslogmessage, 'dst') AS dst,
         message_field(syslogmessage, 'bytes') AS bytes
  FROM syslog_stored
  WHERE contains(syslogmessage, 'conn_allow') AND message_action(syslogmessage) = 'conn_allow'
),
leaders AS (
  SELECT computer, dst, count(*) AS connections,
         sum(if(bytes RLIKE r'\A\d{1,12}\z', try_cast(bytes AS bigint), NULL)) AS total_bytes
  FROM connections
  WHERE dst IS NOT NULL
  GROUP BY computer, dst
  ORDER BY total_bytes DESC NULLS LAST, computer NULLS LAST, dst
  LIMIT :pairs
)
SELECT row_number() OVER (ORDER BY total_bytes DESC NULLS LAST, computer NULLS LAST, dst) AS row_no,
       *
FROM leaders
