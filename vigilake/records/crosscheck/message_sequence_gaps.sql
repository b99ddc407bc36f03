WITH numbers AS (
  SELECT partition_id, sequence_number::bigint AS n, min(enqueued_time) AS enqueued
  FROM hub_messages
  WHERE regexp_full_match(sequence_number, '\d{1,18}')
  GROUP BY ALL
)
SELECT partition_id, lag(n) OVER w + 1 AS first_missing, n - 1 AS last_missing,
       n - lag(n) OVER w - 1 AS missing_messages,
       lag(enqueued) OVER w AS enqueued_before, enqueued AS enqueued_after
FROM numbers
WINDOW w AS (PARTITION BY partition_id ORDER BY n)
QUALIFY missing_messages > 0
