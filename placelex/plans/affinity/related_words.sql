WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS alone
    FROM (SELECT DISTINCT row_id, word FROM {{listing_keywords}} WHERE field <> 'description')),
pairs AS (
    SELECT a.word, b.word AS other_word, count(*) AS together,
           together / (a.alone + b.alone - together) AS jaccard
    FROM held a JOIN held b ON a.row_id = b.row_id AND a.word <> b.word
    GROUP BY a.word, b.word, a.alone, b.alone
    HAVING together >= 3)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY jaccard DESC, other_word)::INT AS rank,
       other_word, together, jaccard
FROM pairs
QUALIFY rank <= 6
