SELECT *, sha256 IN (SELECT indicator FROM live_indicators WHERE attribute_type = 'sha256')
            AS listed
FROM (SELECT lower(sha256) AS sha256, count(DISTINCT computer) AS computers, count(*) AS runs,
             min(eventtime_utc) AS first_run, min(path) AS example_path
      FROM log_fields
      WHERE activity = 'file_exec' AND computer IS NOT NULL AND sha256 IS NOT NULL
      GROUP BY 1)
WHERE computers <= 2
