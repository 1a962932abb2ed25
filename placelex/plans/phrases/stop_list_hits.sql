SELECT word,
       count(*) FILTER (field = 'event_name') AS in_names,
       count(*) FILTER (field = 'group_name') AS in_groups,
       count(*) FILTER (field = 'description') AS in_descriptions
FROM {{stop_tokens}}
LEFT JOIN (SELECT field, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word
           FROM {{listing_texts}}) USING (word)
GROUP BY word
