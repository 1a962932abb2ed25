-- The words of the stop list.
SELECT DISTINCT unnest(regexp_extract_all(lower(word), '[\p{L}\p{N}]+')) AS word
FROM stop_words
