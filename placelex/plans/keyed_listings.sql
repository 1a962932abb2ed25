-- Listings with the key of their city, and whether their coordinates are usable.
SELECT *,
       nullif(trim(regexp_replace(regexp_replace(lower(city), '[0-9]', '', 'g'),
                                  '[\t-\r ]+', ' ', 'g'), ' '), '') AS city_key,
       coalesce(abs(longitude) <= 180 AND abs(lattitude) <= 90
                AND NOT (longitude = 0 AND lattitude = 0), false) AS usable
FROM event_listings
