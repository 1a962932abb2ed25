WITH RECURSIVE described AS (
    SELECT *, nullif(regexp_replace(lower(address), '[^\p{L}\p{N}]', '', 'g'), '') AS street,
           nullif(regexp_replace(lower(location), '[^\p{L}\p{N}]', '', 'g'), '') AS name
    FROM {{current_venues}}),
links (here, there) AS (
    SELECT a.venue_id, b.venue_id FROM described a JOIN described b USING (city_key, street)
    UNION
    SELECT a.venue_id, b.venue_id
    FROM described a JOIN described b USING (name, longitude, lattitude)
    WHERE a.usable),
reach (venue_id, other) AS (
    SELECT venue_id, venue_id FROM described
    UNION SELECT venue_id, there FROM reach JOIN links ON other = here)
SELECT venue_id, min(other) AS place_id, count(*) AS venues FROM reach GROUP BY venue_id
