-- The phrases that count in weighted rankings, with the weight of their field.
SELECT row_id, city_key AS city, group_id, crawled_at, field, phrase,
       CASE field WHEN 'event_name' THEN 2 WHEN 'group_name' THEN 1.5 ELSE 1 END::DOUBLE AS weight
FROM {{rake_phrases}} JOIN {{keyed_listings}} USING (row_id)
WHERE field <> 'description' OR rank <= 5
