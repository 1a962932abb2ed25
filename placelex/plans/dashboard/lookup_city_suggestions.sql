WITH known AS (
    SELECT city_key AS suggestion, count(*) AS uses FROM {{keyed_listings}}
    WHERE city_key IS NOT NULL GROUP BY city_key),
wanted AS (
    SELECT list_key AS asked, count(*) AS requests FROM {{keyed_requests}}
    WHERE route IN ('findevents', 'document') AND list_key IS NOT NULL GROUP BY list_key)
SELECT * FROM {{nearest_keys}}
