SELECT id, array_to_string(regexp_extract_all(info, '[^ \t\r\n]+'), ' ') AS title,
       event_day, date_trunc('week', event_day)::date AS week_start,
       coalesce(MAP {'1': 'high', '2': 'medium', '3': 'low'}[threat_level_id], 'undefined')
         AS threat_level,
       make_timestamp(stamps[1] * 1000000) AS edited_at,
       floor((stamps[2] - stamps[1]) / 3600)::bigint AS hours_to_publish,
       lower(regexp_extract_all(event_creator_email, '@([^@]*)', 1)[-1]) AS creator_domain
FROM (SELECT *,
             if(regexp_full_match(event_date, '\d{4}-\d\d-\d\d'),
                try_cast(event_date AS date), NULL) AS event_day,
             [if(regexp_full_match(t, '\d{1,10}'), nullif(t::bigint, 0), NULL)
              FOR t IN [event_timestamp, publish_timestamp]] AS stamps
      FROM intel_events)
