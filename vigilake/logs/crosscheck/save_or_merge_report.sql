WITH ids AS (
  SELECT export_no, record_id, count(*) AS lines,
         export_no = min(export_no) OVER () AS is_first,
         if(record_id IS NULL, NULL, lag(export_no) OVER by_id) AS seen_in,
         if(record_id IS NULL, NULL, lead(export_no) OVER by_id) AS replaced_in
  FROM syslog_exports
  GROUP BY export_no, record_id
  WINDOW by_id AS (PARTITION BY record_id ORDER BY export_no)
),
loads AS (
  SELECT export_no, if(is_first, 'append', 'merge') AS load_action,
         sum(ids.lines)::bigint AS lines,
         sum(if(is_first, 0, ids.lines - 1))::bigint AS dropped,
         sum(if(is_first, ids.lines, (seen_in IS NULL)::int))::bigint AS inserted,
         count(seen_in) AS updated
  FROM ids
  GROUP BY export_no, is_first
)
SELECT *, (SELECT sum(if(is_first, i.lines, 1))::bigint FROM ids i
           WHERE i.export_no <= l.export_no
             AND (replaced_in IS NULL OR replaced_in > l.export_no)) AS rows_after
FROM loads l
