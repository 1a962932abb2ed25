SELECT DISTINCT page_id, crawl_id, city, state, page_offset, fetched_at,
       coalesce(len(results), 0) AS events,
       coalesce(problem IS NULL AND meta.count > 0, false) AS good,
       coalesce(problem IS NULL AND meta.count = 0, false) AS is_end
FROM api_pages
