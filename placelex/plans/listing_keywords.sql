-- Every keyword occurrence in every text field.
SELECT * FROM (
    SELECT row_id, field, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word
    FROM {{listing_texts}})
WHERE length(word) >= 3 AND word NOT IN (FROM {{stop_tokens}})
