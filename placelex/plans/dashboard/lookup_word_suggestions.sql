WITH known AS (SELECT word AS suggestion, sum(n) AS uses FROM {{counted_pairs}} GROUP BY word),
wanted AS (
    SELECT list_key AS asked, count(*) AS requests FROM {{keyed_requests}}
    WHERE route = 'findcities' AND list_key IS NOT NULL GROUP BY list_key)
SELECT * FROM {{nearest_keys}}
