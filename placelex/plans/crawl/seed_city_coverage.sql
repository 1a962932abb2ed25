SELECT city, count(DISTINCT state) AS states, count(row_id) AS listings,
       count(DISTINCT event_id) AS events,
       CASE WHEN states = 0 THEN 'unlisted' WHEN listings = 0 THEN 'no_events'
            ELSE 'covered' END AS status
FROM (SELECT city_key AS city, row_id, event_id FROM {{keyed_listings}}
      UNION ALL BY NAME
      SELECT trim(regexp_replace(regexp_replace(lower(city), '[0-9]', '', 'g'),
                                 '[\t-\r ]+', ' ', 'g'), ' ') AS city, state
      FROM crawl_cities)
WHERE city <> ''
GROUP BY city
