WITH texts AS (
    SELECT row_id, 'all' AS field, concat_ws(' ', event_name, description, group_name) AS text
    FROM event_listings)
SELECT row_id, event_id, rank, phrase, score_micro
FROM {{text_phrases}} JOIN event_listings USING (row_id)
WHERE rank <= 5
