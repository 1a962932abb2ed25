WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)])
               AS passage
    FROM worded
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM placed
), covered AS (
    SELECT doc_id, word, place,
           bool_or(repeats) OVER (in_order ROWS 12 PRECEDING) AS goes,
           bool_or(repeats) OVER (in_order ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS went
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256,
       count(word) FILTER (goes AND went IS NOT TRUE) AS n_repeats
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
