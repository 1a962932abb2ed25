SELECT DISTINCT * FROM (
    SELECT request_id, unnest(regexp_extract_all(lower(term), '[\p{L}\p{N}]+')) AS word
    FROM lookup_requests WHERE route = 'findcities')
WHERE length(word) >= 3 AND word NOT IN (FROM {{stop_tokens}})
