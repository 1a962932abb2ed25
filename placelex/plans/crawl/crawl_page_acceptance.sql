SELECT page_id, crawl_id, page_offset,
       min(page_offset) FILTER (NOT good) OVER (PARTITION BY crawl_id) AS stop_offset,
       stop_offset IS NULL OR page_offset < stop_offset AS accepted
FROM {{judged_pages}}
