-- Each lower-cased address, name, link and hash, once per line that holds it.
SELECT DISTINCT line_no, computer, eventtime_utc, lower(field) AS indicator
FROM (SELECT *, unnest([src, dst, query_name, url, sha256]) AS field FROM log_fields)
WHERE field IS NOT NULL
