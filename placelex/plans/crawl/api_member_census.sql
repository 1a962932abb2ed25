WITH sent AS (
    SELECT fetched_at, unnest(json_extract(page, '$.results[*]')) AS event
    FROM {{parsed_responses}}),
outer_members AS (
    SELECT fetched_at, unnest(json_keys(event)) AS path, unnest(json_extract(event, '$.*')) AS value
    FROM sent),
members AS (
    SELECT * FROM outer_members
    UNION ALL
    SELECT fetched_at, path || '.' || unnest(json_keys(value)), unnest(json_extract(value, '$.*'))
    FROM outer_members)
SELECT path, count(*) AS events,
       count(*) FILTER (value IS NULL OR json_type(value) = 'NULL') AS nulls,
       min(fetched_at)::DATE AS first_day, max(fetched_at)::DATE AS last_day
FROM members
GROUP BY path
