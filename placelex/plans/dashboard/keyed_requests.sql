-- Each request once, with its term normalised for its route.
SELECT DISTINCT *,
       nullif(if(route = 'findcities',
                 regexp_replace(lower(term), '^[\t-\r ]+|[\t-\r ]+$', '', 'g'),
                 trim(regexp_replace(regexp_replace(lower(term), '[0-9]', '', 'g'),
                                     '[\t-\r ]+', ' ', 'g'), ' ')), '') AS list_key
FROM lookup_requests
