WITH valued AS (
    SELECT row_id, group_id, 'venue' AS field, venue_id::VARCHAR AS value FROM event_listings
    UNION ALL
    SELECT row_id, group_id, 'description',
           if(regexp_full_match(description, '[\t-\r ]*'), NULL, description)
    FROM event_listings),
judged AS (
    SELECT *, coalesce(group_id <> lag(group_id) OVER w AND value = lag(value) OVER w, false)
                  AS suspect
    FROM valued WINDOW w AS (PARTITION BY field ORDER BY row_id))
SELECT row_id, field,
       max(row_id) FILTER (NOT suspect) OVER (PARTITION BY field ORDER BY row_id) AS source_row_id
FROM judged
QUALIFY suspect
