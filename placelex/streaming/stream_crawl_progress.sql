WITH pages AS {{judged_pages}},
offsets AS (
    SELECT crawl_id, page_offset, arg_min(events, page_id) AS held,
           page_offset = row_number() OVER (PARTITION BY crawl_id ORDER BY page_offset) - 1
               AS in_run
    FROM pages WHERE good AND page_offset >= 0
    GROUP BY crawl_id, page_offset),
runs AS (
    SELECT crawl_id, count(*) FILTER (in_run) AS next_offset,
           coalesce(sum(held) FILTER (in_run), 0)::BIGINT AS events,
           count(*) FILTER (NOT in_run) AS waiting
    FROM (SELECT DISTINCT crawl_id FROM pages) LEFT JOIN offsets USING (crawl_id)
    GROUP BY crawl_id)
SELECT *,
       EXISTS (FROM pages p
               WHERE p.crawl_id = runs.crawl_id AND page_offset = next_offset AND is_end)
           AS finished
FROM runs
