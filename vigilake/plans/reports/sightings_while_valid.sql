-- Log lines and hosts that involve each address indicator inside its validity interval.
--
-- A host is counted at its first visit in the interval: the one whose previous visit lies before
-- the start. That makes hosts summable, like lines.
--
-- An address with few intervals compares each with each of its visits. For a widely listed address
-- that would be quadratic, so its visits are also summed by ten minutes and by day, on both the
-- visit's time and the previous one's. An interval then takes whole days, whole ten minutes at its
-- ends, and single visits only at the very edges. Times are microseconds since year 0.
WITH indicators AS (
  SELECT attribute_id, trim(attribute_value) AS address,
         utc_time(attribute_first_seen) AS valid_from,
         utc_time(attribute_last_seen) AS valid_to
  FROM intel_attributes
  WHERE attribute_type IN ('ip-src', 'ip-dst')
),
bounded AS (
  SELECT *,
         coalesce((valid_from - TIMESTAMP_NTZ '0000') DIV INTERVAL 1 MICROSECOND, 1) AS opens,
         coalesce((valid_to - TIMESTAMP_NTZ '0000') DIV INTERVAL 1 MICROSECOND, 1L << 61) AS closes
  FROM indicators
  WHERE valid_from IS NOT NULL OR valid_to IS NOT NULL
),
intervals AS (
  SELECT DISTINCT address, opens, closes FROM bounded WHERE address IS NOT NULL
),
-- Each grain cuts time into cells of one width, and groups them into blocks of the next width.
addresses AS (
  SELECT address,
         if(count(*) <= :few_intervals,
            array((1L AS width, 1L << 62 AS block)),
            array((1L AS width, 600000000L AS block),
                  (600000000L AS width, 86400000000L AS block),
                  (86400000000L AS width, 1L << 62 AS block))) AS grains
  FROM intervals
  GROUP BY address
),
mentions AS (
  SELECT explode(array_distinct(addresses)) AS address, computer, at
  FROM (SELECT array(message_field(syslogmessage, 'src'), message_field(syslogmessage, 'dst'))
                 AS addresses,
               computer, (eventtime_utc - TIMESTAMP_NTZ '0000') DIV INTERVAL 1 MICROSECOND AS at
        FROM syslog_stored
        WHERE eventtime_utc IS NOT NULL)
),
-- Matching on the hash as well gives a join its own shuffle, in which Spark can split a hot key.
daily_visits AS (
  SELECT m.address, grains, computer, at, count(*) AS lines,
         lag(at) OVER same_day AS earlier, lead(at) OVER same_day AS later
  FROM mentions m JOIN addresses a ON m.address = a.address AND hash(m.address) = hash(a.address)
  GROUP BY m.address, grains, computer, at
  WINDOW same_day AS (PARTITION BY m.address, computer, at DIV 86400000000L ORDER BY at)
),
-- Of a busy host, only each day's first and last visit meet in one task.
visits AS (
  SELECT address, grains, at, lines, int(computer IS NOT NULL) AS hosts,
         coalesce(earlier, lag(at, 1, 0) OVER (
           PARTITION BY address, computer, if(earlier IS NULL OR later IS NULL, NULL, at)
           ORDER BY at)) AS before
  FROM daily_visits
),
cells AS (
  SELECT address, g.width, h.width AS before_width,
         at DIV g.block AS block, before DIV h.block AS before_block,
         at DIV g.width AS cell, before DIV h.width AS before_cell,
         sum(if(h.block = 1L << 62, lines, 0)) AS lines, sum(hosts) AS hosts
  FROM visits LATERAL VIEW explode(grains) AS g LATERAL VIEW explode(grains) AS h
  GROUP BY ALL
),
-- An interval looks into the blocks that hold its ends, unless it covers one wholly.
probes AS (
  SELECT address, opens, closes, g.width, h.width AS before_width,
         edge AS block, opens DIV h.block AS before_block
  FROM (SELECT i.*, grains
        FROM intervals i
        JOIN addresses a ON i.address = a.address AND hash(i.address) = hash(a.address))
  LATERAL VIEW explode(grains) AS g
  LATERAL VIEW explode(grains) AS h
  LATERAL VIEW explode(array_distinct(array(opens DIV g.block, closes DIV g.block))) AS edge
  WHERE edge * g.block < opens OR (edge + 1) * g.block - 1 > closes
),
counts AS (
  SELECT address, opens, closes, sum(lines) AS lines,
         sum(hosts) FILTER (WHERE before_cell < opens DIV before_width) AS computers
  FROM probes JOIN cells USING (address, width, before_width, block, before_block)
  WHERE cell * width >= opens AND (cell + 1) * width - 1 <= closes
  GROUP BY ALL
)
SELECT attribute_id, valid_from, valid_to,
       coalesce(lines, 0) AS lines, coalesce(computers, 0) AS computers
FROM bounded b
LEFT JOIN counts c ON b.address = c.address AND b.opens = c.opens AND b.closes = c.closes
                  AND hash(b.address) = hash(c.address)
