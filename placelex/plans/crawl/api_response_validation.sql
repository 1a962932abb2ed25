SELECT response_id,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[\t-\r ]*') THEN 'no_body'
            WHEN page IS NULL THEN 'invalid'
            WHEN (page ->> '$.problem') IS NOT NULL THEN 'problem'
            WHEN claimed IS NULL THEN 'no_count'
            WHEN claimed <> events THEN 'count_mismatch'
            WHEN claimed = 0 THEN 'end'
            ELSE 'ok' END AS status,
       events
FROM (SELECT *,
             CASE WHEN json_type(page, '$.meta.count') IN ('BIGINT', 'UBIGINT')
                    OR abs(try_cast((page -> '$.meta.count')::VARCHAR AS DOUBLE)) >= 2 ** 63
                  THEN (page ->> '$.meta.count')::DOUBLE END AS claimed,
             CASE WHEN page IS NOT NULL
                  THEN coalesce(json_array_length(page, '$.results'), 0)::INT END AS events
      FROM {{parsed_responses}})
