WITH sightings AS (
    SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY event_id) AS total,
           (event_name, description, venue_id, group_name) IS DISTINCT FROM
               lag((event_name, description, venue_id, group_name)) OVER w AS opens
    FROM event_listings
    WHERE event_id IS NOT NULL
    WINDOW w AS (PARTITION BY event_id ORDER BY crawled_at, row_id))
SELECT event_id, (row_number() OVER w)::INT AS version,
       row_id AS first_row_id, event_name, venue_id,
       crawled_at AS valid_from, lead(crawled_at) OVER w AS valid_to,
       coalesce(lead(place) OVER w, total + 1) - place AS sightings
FROM sightings
WHERE opens
WINDOW w AS (PARTITION BY event_id ORDER BY place)
