WITH demand AS (SELECT word, count(*) AS searches FROM {{searched_keywords}} GROUP BY word),
supply AS (
    SELECT word, count(DISTINCT event_id) AS offered
    FROM {{listing_keywords}} JOIN event_listings USING (row_id)
    WHERE field <> 'description' GROUP BY word)
SELECT word, searches, coalesce(offered, 0) AS events,
       searches / nullif(offered, 0) AS searches_per_event
FROM demand LEFT JOIN supply USING (word)
