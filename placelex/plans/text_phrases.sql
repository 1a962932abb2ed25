-- The ranked phrases of texts(row_id, field, text), which the including statement provides.
WITH tokens AS (
    SELECT row_id, field, unnest(found) AS word, generate_subscripts(found, 1) AS pos
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}]+|[^ \r\x0B\f]') AS found
          FROM texts)),
marked AS (
    SELECT *, word IN (FROM {{stop_tokens}}) OR NOT regexp_matches(word, '[\p{L}\p{N}]') AS breaks
    FROM tokens),
runs AS (
    SELECT *, sum(breaks::INT) OVER (PARTITION BY row_id, field ORDER BY pos) AS run
    FROM marked QUALIFY NOT breaks),
measured AS (SELECT *, count(*) OVER (PARTITION BY row_id, field, run) AS words FROM runs),
scored AS (
    SELECT *, sum(words) OVER w * 1000000 // count(*) OVER w AS score
    FROM measured WINDOW w AS (PARTITION BY row_id, field, word)),
phrases AS (
    SELECT DISTINCT row_id, field, string_agg(word, ' ' ORDER BY pos) AS phrase,
           sum(score)::BIGINT AS score_micro
    FROM scored GROUP BY row_id, field, run)
SELECT *,
       row_number() OVER (PARTITION BY row_id, field ORDER BY score_micro DESC, phrase)::INT AS rank
FROM phrases
