WITH known (route, value) AS (
    SELECT 'findcities', word FROM {{word_city_lists}}
    UNION SELECT 'findevents', city FROM {{weighted_city_rankings}}
    UNION SELECT 'document', city_key FROM {{keyed_listings}})
SELECT requested_at::DATE AS day, r.route, count(*) AS requests, count(typed.value) AS raw_hits,
       count(normalised.value) AS hits
FROM {{keyed_requests}} r
LEFT JOIN known typed ON typed.route = r.route AND typed.value = term
LEFT JOIN known normalised ON normalised.route = r.route AND normalised.value = list_key
WHERE r.route IN ('findcities', 'findevents', 'document')
GROUP BY ALL
