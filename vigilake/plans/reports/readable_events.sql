-- The text fields of stored threat events as typed values. One that cannot be read is null.
WITH typed AS (
  SELECT *,
         if(event_date RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d\z', try_cast(event_date AS date), NULL)
           AS event_day,
         if(event_timestamp RLIKE r'\A\d{1,10}\z',
            nullif(try_cast(event_timestamp AS bigint), 0), NULL) AS edited,
         if(publish_timestamp RLIKE r'\A\d{1,10}\z',
            nullif(try_cast(publish_timestamp AS bigint), 0), NULL) AS released
  FROM intel_events
)
SELECT id,
       trim(regexp_replace(info, r'[ \t\r\n]+', ' ')) AS title,
       event_day,
       date_sub(event_day, weekday(event_day)) AS week_start,
       CASE threat_level_id WHEN '1' THEN 'high' WHEN '2' THEN 'medium' WHEN '3' THEN 'low'
            ELSE 'undefined' END AS threat_level,
       TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * edited AS edited_at,
       floor((released - edited) / 3600) AS hours_to_publish,
       if(contains(event_creator_email, '@'),
          lower(substring_index(event_creator_email, '@', -1)), NULL) AS creator_domain
FROM typed
