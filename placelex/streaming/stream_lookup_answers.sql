SELECT request_id, route, coalesce(string_agg(item, '|' ORDER BY rank), '') AS answer,
       count(item)::INT AS results
FROM {{keyed_requests}}
LEFT JOIN (SELECT request_id, rank, word AS item FROM {{lookup_top_words}}
           UNION ALL SELECT request_id, rank, city FROM {{lookup_top_cities}}) USING (request_id)
WHERE route IN ('findevents', 'findcities')
GROUP BY request_id, route
