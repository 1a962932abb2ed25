-- For wanted(asked, requests) the nearest of known(suggestion, uses); the including statement
-- provides both. DuckDB measures edits in bytes, so each pair is first spelled in single bytes.
WITH missed AS (FROM wanted WHERE asked NOT IN (SELECT suggestion FROM known)),
pairs AS (
    SELECT asked, suggestion, uses,
           array_to_string(list_distinct(regexp_extract_all(asked || suggestion, '(?s).')), '')
               AS letters,
           array_to_string(list_transform(range(1, 128), lambda c: chr(c::INT)), '') AS bytes
    FROM missed JOIN known
      ON abs(length(asked) - length(suggestion)) <= 2
     AND levenshtein(asked, suggestion)
         <= 2 + strlen(asked || suggestion) - length(asked || suggestion)),
near AS (
    SELECT *, levenshtein(translate(asked, letters, bytes),
                          translate(suggestion, letters, bytes))::INT AS distance
    FROM pairs WHERE distance <= 2)
SELECT asked, requests, suggestion, distance
FROM missed LEFT JOIN near USING (asked)
QUALIFY row_number() OVER (PARTITION BY asked ORDER BY distance, uses DESC, suggestion) = 1
