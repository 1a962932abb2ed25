WITH found AS (SELECT *, count(*) OVER (PARTITION BY city, state) AS events FROM {{seed_events}})
SELECT a.city AS city_a, a.state AS state_a, b.city AS city_b, b.state AS state_b,
       count(*) AS shared, shared / (a.events + b.events - shared) AS jaccard
FROM found a JOIN found b ON a.id = b.id AND (a.city, a.state) < (b.city, b.state)
GROUP BY a.city, a.state, a.events, b.city, b.state, b.events
