SELECT response_id, pos, event ->> '$.id' AS event_id, event ->> '$.name' AS event_name,
       event ->> '$.venue.city' AS city, (event ->> '$.group.id')::BIGINT AS group_id,
       event ->> '$.group.name' AS group_name, fetched_at::DATE AS day
FROM {{response_events}}
