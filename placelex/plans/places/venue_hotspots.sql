WITH RECURSIVE venues AS MATERIALIZED (SELECT * FROM {{current_venues}} WHERE usable),
neighbours AS MATERIALIZED (
    SELECT a.venue_id AS here, b.venue_id AS there FROM venues a, venues b
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(a.lattitude - b.lattitude) / 2) ** 2
        + cos(radians(a.lattitude)) * cos(radians(b.lattitude))
          * sin(radians(a.longitude - b.longitude) / 2) ** 2))) <= 200),
cores AS (SELECT here AS core FROM neighbours GROUP BY here HAVING count(*) >= 4),
reach (core, other) AS (
    SELECT core, core FROM cores
    UNION
    SELECT core, there FROM reach JOIN neighbours ON other = here WHERE there IN (FROM cores)),
hotspots AS (SELECT core, min(other) AS hotspot FROM reach GROUP BY core)
SELECT here AS venue_id,
       CASE WHEN count(*) >= 4 THEN 'core' WHEN count(core) > 0 THEN 'border'
            ELSE 'alone' END AS role,
       min(hotspot) AS hotspot_id
FROM neighbours LEFT JOIN hotspots ON there = core
GROUP BY here
