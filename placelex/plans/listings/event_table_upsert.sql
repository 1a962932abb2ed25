WITH sightings AS (
    SELECT page_id, fetched_at, pos, e.id AS event_id, e.name AS event_name, e.venue.city AS city,
           e."group".name AS group_name
    FROM (SELECT *, unnest(results) AS e, generate_subscripts(results, 1) AS pos FROM api_pages)),
cleaned AS (
    SELECT page_id, fetched_at, pos,
           replace(regexp_replace(COLUMNS(* EXCLUDE (page_id, fetched_at, pos)),
                                  '[^\x00-\x7F]', '', 'g'), ',', ' ')
    FROM sightings WHERE event_id IS NOT NULL),
crawled AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1),
stored AS {{current_versions}}
SELECT event_id, c.event_name, c.city, c.group_name, fetched_at AS seen_at,
       if(crawled_at IS NULL, 'inserted', 'updated') AS action
FROM crawled c LEFT JOIN stored USING (event_id)
WHERE crawled_at IS NULL OR fetched_at > crawled_at
UNION ALL
SELECT event_id, s.event_name, s.city, s.group_name, crawled_at, 'kept'
FROM stored s LEFT JOIN crawled USING (event_id)
WHERE fetched_at IS NULL OR fetched_at <= crawled_at
