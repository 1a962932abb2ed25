-- One row per event of each response that reports no problem.
SELECT * EXCLUDE (body, page, results), unnest(results) AS event,
       generate_subscripts(results, 1)::INT - 1 AS pos
FROM (SELECT *, json_extract(page, '$.results[*]') AS results
      FROM {{parsed_responses}}
      WHERE (page ->> '$.problem') IS NULL)
