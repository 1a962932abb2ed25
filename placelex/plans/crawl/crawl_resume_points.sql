WITH recent AS (
    SELECT * FROM {{judged_pages}}
    QUALIFY crawl_id = first_value(crawl_id) OVER (
        PARTITION BY city, state ORDER BY fetched_at DESC, page_id DESC)),
crawls AS (
    SELECT city, state, crawl_id, list(page_offset) AS fetched,
           coalesce(list(page_offset) FILTER (good), []) AS good_at,
           list(page_offset) FILTER (is_end) AS end_at
    FROM recent GROUP BY ALL)
SELECT city, state, crawl_id,
       coalesce(list_filter(range(len(fetched) + 1), lambda o: NOT list_contains(good_at, o))[1], 0)
           AS next_offset,
       CASE WHEN crawl_id IS NULL THEN 'not_started'
            WHEN list_contains(end_at, next_offset) THEN 'complete'
            WHEN list_contains(fetched, next_offset) THEN 'failed'
            ELSE 'interrupted' END AS status
FROM (SELECT DISTINCT city, state FROM crawl_cities) LEFT JOIN crawls USING (city, state)
