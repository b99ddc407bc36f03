-- The event of every usable response, under the stored table's names.
SELECT fetched_at, response_id, event_id AS id,
       event ->> 'orgc_id' AS orgc_id,
       event ->> 'org_id' AS org_id,
       if(json_type(event, 'Feed') = 'ARRAY',
          [feed ->> 'id' FOR feed IN json_extract(event, '$.Feed[*]')], NULL) AS feed_id,
       event ->> 'date' AS event_date,
       event ->> 'threat_level_id' AS threat_level_id,
       event ->> 'info' AS info,
       flags[1] AS published,
       event ->> 'uuid' AS uuid,
       event ->> 'attribute_count' AS attribute_count,
       event ->> 'analysis' AS analysis,
       event ->> 'timestamp' AS event_timestamp,
       event ->> 'distribution' AS distribution,
       flags[2] AS proposal_email_lock,
       flags[3] AS "locked",
       event ->> 'publish_timestamp' AS publish_timestamp,
       event ->> 'sharing_group_id' AS sharing_group_id,
       flags[4] AS disable_correlation,
       event ->> 'extends_uuid' AS extends_uuid,
       flags[5] AS protected,
       event ->> 'event_creator_email' AS event_creator_email
FROM (SELECT *, [if(json_type(event, flag) = 'BOOLEAN', (event ->> flag)::boolean, NULL)
                 FOR flag IN ['published', 'proposal_email_lock', 'locked', 'disable_correlation',
                              'protected']] AS flags
      FROM usable_events)
