-- Every record of every delivery. Delivery 1 is a message's first.
WITH listed AS (
  SELECT * EXCLUDE (body), try(body::json) -> '$.records[*]' AS items,
         row_number() OVER (PARTITION BY partition_id, sequence_number) AS delivery
  FROM hub_messages
),
items AS (
  SELECT * EXCLUDE (items), unnest(range(len(items)))::int AS record_position, unnest(items) AS item
  FROM listed
)
SELECT *,
       item ->> 'Action' AS "Action",
       CASE WHEN regexp_full_match(
                   item ->> 'TimeGenerated',
                   '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(try_cast(
                   regexp_replace(item ->> 'TimeGenerated', '(:\d\d:\d\d(\.\d+)?)$', '\1Z')
                   AS timestamptz)))
       END AS TimeGenerated,
       if(json_type(item, 'Active') = 'BOOLEAN', (item ->> 'Active')::boolean, NULL) AS Active,
       try_cast((item -> 'ConfidenceScore')::text AS double) AS ConfidenceScore,
       item ->> 'Description' AS Description,
       item ->> 'DomainName' AS DomainName,
       item ->> 'ExternalIndicatorId' AS ExternalIndicatorId,
       item ->> 'FileHashType' AS FileHashType,
       item ->> 'FileHashValue' AS FileHashValue,
       item ->> 'NetworkSourceIP' AS NetworkSourceIP,
       item ->> 'SourceSystem' AS SourceSystem,
       item ->> 'Tags' AS Tags,
       item ->> 'TenantId' AS TenantId,
       item ->> 'ThreatType' AS ThreatType,
       item ->> 'TrafficLightProtocolLevel' AS TrafficLightProtocolLevel,
       item ->> 'Type' AS "Type",
       item ->> 'Url' AS Url,
       item ->> '$.Owner.email' AS owner_email,
       [if(regexp_full_match(n, '-?\d+'), try_cast(n AS int), NULL)
        FOR n IN [(item -> '$.AdditionalData.alertsCount')::text,
                  (item -> '$.AdditionalData.bookmarksCount')::text,
                  (item -> '$.AdditionalData.commentsCount')::text]] AS counters,
       from_json(item -> '$.AdditionalData.alertProductNames', '["text"]') AS products,
       from_json(item -> '$.AdditionalData.tactics', '["text"]') AS tactics,
       from_json(item -> '$.AdditionalData.techniques', '["text"]') AS techniques,
       coalesce(nullif(replace(item ->> 'Type', ' ', '_'), ''), 'unknown') AS table_name
FROM items
