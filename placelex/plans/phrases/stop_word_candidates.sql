WITH keyed AS (SELECT * FROM {{keyed_listings}} WHERE city_key IS NOT NULL),
totals AS (SELECT count(*) AS n, count(DISTINCT city_key) AS c FROM keyed)
SELECT word, count(DISTINCT row_id) AS listings, count(DISTINCT city_key) AS cities,
       listings / (SELECT n FROM totals) AS listing_share,
       cities / (SELECT c FROM totals) AS city_share
FROM {{listing_keywords}} JOIN keyed USING (row_id)
WHERE field = 'description'
GROUP BY word
HAVING 50 * listings >= (SELECT n FROM totals) AND 4 * cities >= (SELECT c FROM totals)
