SELECT * FROM (SELECT *, unnest(string_split(phrase, ' ')) AS word FROM {{weighted_phrases}})
WHERE length(word) >= 3
