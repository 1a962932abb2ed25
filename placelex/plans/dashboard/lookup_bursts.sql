WITH daily AS (
    SELECT requested_at::DATE AS day, route, list_key, count(*) AS requests
    FROM {{keyed_requests}}
    WHERE route IN ('findevents', 'findcities', 'document') AND list_key IS NOT NULL
    GROUP BY ALL),
with_history AS (
    SELECT *, least(day - (SELECT min(requested_at)::DATE FROM lookup_requests), 7) AS covered
    FROM daily)
SELECT a.day, a.route, a.list_key, a.requests, coalesce(sum(b.requests), 0) / covered AS usual
FROM with_history a LEFT JOIN daily b
  ON a.route = b.route AND a.list_key = b.list_key AND b.day BETWEEN a.day - 7 AND a.day - 1
WHERE covered > 0
GROUP BY a.day, a.route, a.list_key, a.requests, covered
HAVING a.requests >= greatest(5, 4 * usual)
