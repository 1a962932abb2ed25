WITH RECURSIVE found AS (SELECT [city, state] AS seed, id FROM {{seed_events}}),
links AS (SELECT DISTINCT a.seed AS here, b.seed AS there FROM found a JOIN found b USING (id)),
reach (seed, other) AS (
    SELECT DISTINCT [city, state], [city, state] FROM api_pages
    UNION SELECT seed, there FROM reach JOIN links ON other = here),
members AS (SELECT seed, min(other) AS region FROM reach GROUP BY seed),
regions AS (
    SELECT region, count(DISTINCT seed) AS seeds, count(DISTINCT id) AS events
    FROM members LEFT JOIN found USING (seed) GROUP BY region)
SELECT seed[1] AS city, seed[2] AS state, region[1] AS region_city, region[2] AS region_state,
       seeds, events
FROM members JOIN regions USING (region)
