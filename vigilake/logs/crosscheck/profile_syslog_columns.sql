WITH counted AS (
  SELECT column_name, cell, count(*) AS n
  FROM (SELECT COLUMNS(*)::text FROM syslog_stored)
       UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::bigint AS total_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::bigint AS null_rows,
       count(cell) AS distinct_values,
       max(if(cell IS NULL, 0, n)) AS top_value_rows,
       sum(if(cell = '', n, 0)) FILTER (is_text)::bigint AS empty_rows,
       min(length(cell)) FILTER (is_text)::int AS min_length,
       max(length(cell)) FILTER (is_text)::int AS max_length
FROM (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE syslog_stored))
LEFT JOIN counted USING (column_name)
GROUP BY column_name
