-- Each response once, with its body as JSON if that is one complete object.
SELECT DISTINCT *,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS page
FROM api_responses
