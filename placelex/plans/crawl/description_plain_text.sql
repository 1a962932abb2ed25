SELECT DISTINCT page_id, pos, event.id AS event_id,
       (event.description)
           .regexp_replace('(?is)<script\b.*?</script\s*>', ' ', 'g')
           .regexp_replace('(?is)<style\b.*?</style\s*>', ' ', 'g')
           .regexp_replace('(?s)<!--.*?-->', ' ', 'g')
           .regexp_replace('<[^>]*>', ' ', 'g')
           .regexp_replace('&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);?', ' ', 'g')
           .regexp_replace('[\t-\r ]+', ' ', 'g').trim(' ') AS plain_text
FROM (SELECT page_id, unnest(results) AS event, generate_subscripts(results, 1)::INT - 1 AS pos
      FROM api_pages)
WHERE event.description IS NOT NULL
