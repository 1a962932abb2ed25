SELECT phrase, count(*) AS referenced, count(*) FILTER (rank <= 5) AS extracted,
       extracted / referenced AS exclusivity, exclusivity * extracted AS essentiality
FROM {{rake_phrases}}
WHERE field = 'description'
GROUP BY phrase
HAVING extracted > 0
