WITH counts AS (
    SELECT zoom, floor(longitude * zoom)::INT AS cell_x, floor(lattitude * zoom)::INT AS cell_y,
           word, count(DISTINCT row_id) AS n
    FROM (SELECT *, unnest([1, 4, 16]) AS zoom FROM {{keyed_listings}} WHERE usable)
    JOIN {{listing_keywords}} USING (row_id)
    WHERE field <> 'description'
    GROUP BY ALL)
SELECT zoom, cell_x, cell_y,
       row_number() OVER (PARTITION BY zoom, cell_x, cell_y ORDER BY n DESC, word)::INT AS rank,
       word, n
FROM counts
QUALIFY rank <= 6
