-- Hosts ranked within each day by their warnings and errors.
--
-- A window over a whole day would sort all hosts in one task. Ranks come from the number of hosts
-- per count instead. Hosts with the same count are numbered in alphabetical slices, which are cut
-- at host names picked by a hash. Hashing whole rows of the counts lets the cuts reuse their
-- shuffle, so the log table is scanned once.
WITH hosts AS (
  SELECT date(timegenerated_utc) AS log_day, computer, count(*) AS problem_lines
  FROM syslog_stored
  WHERE computer IS NOT NULL AND date(timegenerated_utc) IS NOT NULL
    AND lower(severity_level) IN ('warning', 'err', 'crit', 'alert', 'emerg')
  GROUP BY ALL
),
cuts AS (
  SELECT collect_set(computer) FILTER (
           WHERE hash(log_day, computer, problem_lines) / pow(2, 32) + 0.5 < 1 / :hosts_per_slice
         ) AS names
  FROM hosts
),
sliced AS (
  -- A slice that cannot be null keeps the join below from adding a filter to one side's scan.
  SELECT log_day, computer, problem_lines,
         coalesce(size(filter(names, name -> name <= computer)), 0) AS slice
  FROM (SELECT *, (SELECT names FROM cuts) AS names FROM hosts)
),
slices AS (
  SELECT log_day, problem_lines, slice,
         sum(count(*)) OVER (PARTITION BY log_day) AS day_hosts,
         sum(count(*)) OVER (PARTITION BY log_day ORDER BY problem_lines) AS hosts_not_ahead,
         sum(count(*)) OVER (PARTITION BY log_day ORDER BY problem_lines DESC, slice) - count(*)
           AS hosts_before,
         dense_rank() OVER (PARTITION BY log_day ORDER BY problem_lines DESC) AS dense_host_rank
  FROM sliced
  GROUP BY log_day, problem_lines, slice
),
numbered AS (
  SELECT *,
         hosts_before + row_number() OVER (PARTITION BY log_day, problem_lines, slice
                                           ORDER BY computer) AS place,
         day_hosts DIV 4 AS quartile_size,
         day_hosts % 4 AS larger_quartiles
  FROM sliced JOIN slices USING (log_day, problem_lines, slice)
)
SELECT log_day, computer, problem_lines,
       int(place) AS row_no,
       int(day_hosts - hosts_not_ahead + 1) AS host_rank,
       dense_host_rank,
       int(if(place <= larger_quartiles * (quartile_size + 1),
              (place - 1) DIV (quartile_size + 1),
              (place - 1 - larger_quartiles) DIV greatest(quartile_size, 1))) + 1 AS quartile
FROM numbered
