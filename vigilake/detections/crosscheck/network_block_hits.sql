WITH blocks AS (
  SELECT DISTINCT bits, n // (1::bigint << (32 - bits)) * (1::bigint << (32 - bits)) AS low
  FROM (SELECT p[5] AS bits, ((p[1] * 256 + p[2]) * 256 + p[3]) * 256 + p[4] AS n
        FROM (SELECT regexp_split_to_array(indicator, '[./]')::bigint[] AS p
              FROM live_indicators
              WHERE attribute_to_ids AND regexp_full_match(
                replace(indicator, '/', './'),
                '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}/(3[0-2]|[12]?\d)')))
),
addresses AS (
  SELECT address, count(*) AS lines, string_split(address, '.')::bigint[] AS p
  FROM (SELECT unnest(list_distinct([src, dst])) AS address FROM log_fields)
  WHERE regexp_full_match(address || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
  GROUP BY address
)
SELECT address,
       arg_max(concat_ws('.', low >> 24, (low >> 16) % 256, (low >> 8) % 256, low % 256)
               || '/' || bits, bits) AS block,
       count(*) AS blocks, lines
FROM addresses
JOIN blocks ON ((p[1] * 256 + p[2]) * 256 + p[3]) * 256 + p[4]
               BETWEEN low AND low + (1::bigint << (32 - bits)) - 1
GROUP BY address, lines
