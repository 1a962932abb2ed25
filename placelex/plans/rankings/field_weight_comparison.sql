WITH variants (variant, of_name, of_group, of_description) AS (
    VALUES ('base', 2, 1.5, 1), ('no_description', 2, 1.5, 0), ('equal', 1, 1, 1),
           ('name_only', 1, 0, 0), ('description_only', 0, 0, 1)),
weights AS (
    SELECT city, variant, word,
           sum(n * CASE field WHEN 'event_name' THEN of_name WHEN 'group_name' THEN of_group
                              ELSE of_description END) AS weight
    FROM {{city_field_word_counts}}, variants
    GROUP BY city, variant, word),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY city, variant ORDER BY weight DESC, word) AS rank
    FROM weights QUALIFY rank <= 6)
SELECT v.city, v.variant, count(b.word)::INT AS shared,
       (count(*) FILTER (b.rank = v.rank))::INT AS same_rank,
       min(v.word) FILTER (v.rank = 1 AND v.weight > 0) AS top_word
FROM lists v
LEFT JOIN lists b ON b.variant = 'base' AND b.city = v.city AND b.word = v.word AND v.weight > 0
WHERE v.variant <> 'base'
GROUP BY v.city, v.variant
