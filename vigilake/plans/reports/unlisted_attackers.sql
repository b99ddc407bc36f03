-- Sources with failed logins and denied connections, no successful login, and no listing.
-- One pass over the logs answers the first three conditions.
WITH attempts AS (
  SELECT message_action(syslogmessage) AS activity,
         message_field(syslogmessage, 'src') AS src,
         eventtime_utc
  FROM syslog_stored
  WHERE contains(syslogmessage, 'login_') OR contains(syslogmessage, 'conn_deny')
),
attackers AS (
  SELECT src,
         count_if(activity = 'login_failed') AS failures,
         max(eventtime_utc) FILTER (WHERE activity = 'login_failed') AS last_failure
  FROM attempts
  WHERE src IS NOT NULL
  GROUP BY src
  HAVING failures > 0 AND any(activity = 'conn_deny') AND NOT any(activity = 'login_ok')
)
SELECT * FROM attackers
LEFT ANTI JOIN (SELECT DISTINCT trim(attribute_value) AS src FROM intel_attributes) USING (src)
