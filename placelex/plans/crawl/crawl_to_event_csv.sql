WITH listed AS (
    SELECT *, (page ->> '$.problem') IS NULL
              AND coalesce(try_cast((page -> '$.meta.count')::VARCHAR AS DOUBLE) > 0, false) AS good
    FROM {{parsed_responses}} SEMI JOIN crawl_cities USING (city, state)),
accepted AS (
    SELECT response_id FROM listed
    QUALIFY bool_and(good) OVER (PARTITION BY crawl_id ORDER BY page_offset)),
members AS (
    SELECT response_id, pos, event,
           event ->> '$.id' AS event_id, event ->> '$.name' AS event_name,
           event ->> '$.description' AS description,
           event ->> '$.venue.localized_country_name' AS country, event ->> '$.venue.city' AS city,
           event ->> '$.venue.address_1' AS address, event ->> '$.venue.name' AS location,
           event ->> '$.group.name' AS group_name, event ->> '$.group.urlname' AS group_urlname,
           CASE WHEN json_type(event, '$.group') = 'OBJECT'
                THEN coalesce(event ->> '$.group.who', '') END AS group_desc
    FROM {{response_events}} SEMI JOIN accepted USING (response_id)),
cleaned AS (
    SELECT response_id, pos, event,
           replace(regexp_replace(COLUMNS(* EXCLUDE (response_id, pos, event)),
                                  '[^\x00-\x7F]', '', 'g'), ',', ' ')
    FROM members)
SELECT response_id, pos, event_id, event_name,
       description.replace(chr(10), ' ').replace(chr(13), '')
           .regexp_replace('(?is)<script\b.*?</script\s*>', '', 'g')
           .regexp_replace('(?is)<style\b.*?</style\s*>', '', 'g')
           .regexp_replace('(?s)<!--.*?-->', '', 'g')
           .regexp_replace('<[^>]*>', '', 'g')
           .regexp_replace('(?i)&(#[0-9]+|#x[0-9a-f]+|[a-z][a-z0-9]*);?', '', 'g') AS description,
       (event ->> '$.venue.id')::BIGINT AS venue_id, country, city, address, location,
       (event ->> '$.venue.lon')::DOUBLE AS longitude,
       (event ->> '$.venue.lat')::DOUBLE AS lattitude,
       (event ->> '$.group.id')::BIGINT AS group_id, group_name, group_desc,
       (event ->> '$.group.group_lon')::DOUBLE AS group_lon,
       (event ->> '$.group.group_lat')::DOUBLE AS group_lat, group_urlname
FROM cleaned
