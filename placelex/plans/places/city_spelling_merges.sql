WITH keyed AS (
    SELECT city_key AS city, group_id, count(*) OVER (PARTITION BY city_key) AS listings,
           count(*) OVER (PARTITION BY city_key, group_id) AS in_group
    FROM {{keyed_listings}} WHERE city_key IS NOT NULL),
homed AS (
    SELECT *, first_value(city) OVER w AS merge_into, first_value(listings) OVER w AS listings_there
    FROM keyed WHERE group_id IS NOT NULL
    WINDOW w AS (PARTITION BY group_id ORDER BY in_group DESC, city)),
-- DuckDB measures edits in bytes, so each pair is first spelled in single bytes.
pairs AS (
    SELECT city, merge_into, listings, count(*) AS support,
           array_to_string(list_distinct(regexp_extract_all(city || merge_into, '.')), '')
               AS letters,
           array_to_string(list_transform(range(1, 128), lambda c: chr(c::INT)), '') AS bytes
    FROM homed WHERE listings_there > listings GROUP BY city, merge_into, listings)
SELECT city, merge_into,
       CASE WHEN regexp_replace(city, '[ ,]+[a-z]{2}$', '') = merge_into THEN 'state_code'
            WHEN levenshtein(translate(city, letters, bytes),
                             translate(merge_into, letters, bytes)) <= 2 THEN 'typo' END AS reason,
       listings, support
FROM pairs
WHERE reason IS NOT NULL AND 2 * support > listings
