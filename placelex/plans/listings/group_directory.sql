WITH hosted AS (
    SELECT *, count(city_key) OVER (PARTITION BY group_id, city_key) AS in_city
    FROM {{keyed_listings}} WHERE group_id IS NOT NULL)
SELECT group_id,
       last(group_name ORDER BY crawled_at, row_id) AS group_name,
       last(group_desc ORDER BY crawled_at, row_id) AS group_desc,
       last(group_urlname ORDER BY crawled_at, row_id) AS group_urlname,
       count(DISTINCT group_name) AS names, count(DISTINCT event_id) AS events,
       first(city_key ORDER BY in_city DESC, city_key) AS main_city,
       min(crawled_at)::DATE AS first_day, max(crawled_at)::DATE AS last_day
FROM hosted
GROUP BY group_id
