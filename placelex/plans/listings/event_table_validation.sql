WITH checked AS (
    SELECT row_id,
           regexp_full_match(coalesce(event_id, ''), '[\t-\r ]*') AS no_id,
           regexp_full_match(coalesce(event_name, ''), '[\t-\r ]*') AS no_name,
           city_key IS NULL AS no_city,
           (longitude IS NOT NULL OR lattitude IS NOT NULL) AND NOT usable AS bad_position,
           regexp_matches(concat(event_name, description, group_name), ',|[^\x00-\x7F]')
               AS not_cleaned,
           row_number() OVER (
               PARTITION BY event_id, event_name, description, venue_id, country, city, address,
                            location, longitude, lattitude, group_id, group_name, group_desc,
                            group_lon, group_lat, group_urlname
               ORDER BY row_id) > 1 AS repeat
    FROM {{keyed_listings}})
SELECT row_id, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_id)) INTO NAME rule VALUE broken)
WHERE broken
