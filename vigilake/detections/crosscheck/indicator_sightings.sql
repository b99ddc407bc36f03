SELECT indicator, count(DISTINCT line_no) AS lines, count(DISTINCT computer) AS computers,
       min(eventtime_utc) AS first_seen, max(eventtime_utc) AS last_seen,
       count(DISTINCT attribute_event_id) AS events
FROM log_observables JOIN live_indicators USING (indicator)
WHERE attribute_to_ids
GROUP BY indicator
