WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY feed) AS size
  FROM (SELECT DISTINCT unnest(feed_id) AS feed, indicator
        FROM intel_events JOIN live_indicators ON attribute_event_id = id)
)
SELECT a.feed AS feed_id, b.feed AS other_feed_id, f.name AS feed_name, a.size AS feed_values,
       count(*) AS shared_values, count(*) / a.size AS covered_share
FROM members a
JOIN members b ON a.indicator = b.indicator AND a.feed != b.feed
LEFT JOIN intel_feeds f ON f.id = a.feed
GROUP BY a.feed, b.feed, f.name, a.size
