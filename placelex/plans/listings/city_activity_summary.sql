WITH keyed AS (
    SELECT *, count(group_id) OVER (PARTITION BY city_key, group_id) AS of_group
    FROM {{keyed_listings}} WHERE city_key IS NOT NULL)
SELECT city_key AS city, count(*) AS listings, count(DISTINCT event_id) AS events,
       count(DISTINCT group_id) AS hosts, count(DISTINCT venue_id) AS venues,
       first(group_id ORDER BY of_group DESC, group_id) AS top_group_id,
       nullif(max(of_group), 0) / listings AS top_group_share
FROM keyed
GROUP BY city_key
