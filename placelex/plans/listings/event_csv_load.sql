WITH files AS (
    SELECT file_id,
           list_filter(regexp_extract_all(csv_text.replace(chr(13) || chr(10), chr(10)),
                                          '(?:"[^"]*"|[^"\n])*'), lambda r: r <> '') AS records
    FROM event_csv_files),
split AS (
    SELECT file_id,
           list_transform(
               regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
               lambda v: nullif(if(v LIKE '"%', replace(v[2:-2], '""', '"'), v), '')) AS f
    FROM (SELECT file_id, unnest(records[2:]) AS record FROM files))
SELECT file_id, f[1] AS event_id, f[2] AS event_name, f[3] AS description,
       try_cast(f[4] AS BIGINT) AS venue_id, f[5] AS country, f[6] AS city, f[7] AS address,
       f[8] AS location, try_cast(f[9] AS DOUBLE) AS longitude,
       try_cast(f[10] AS DOUBLE) AS lattitude, try_cast(f[11] AS BIGINT) AS group_id,
       f[12] AS group_name, f[13] AS group_desc, try_cast(f[14] AS DOUBLE) AS group_lon,
       try_cast(f[15] AS DOUBLE) AS group_lat, f[16] AS group_urlname
FROM split
WHERE len(f) = 16
  AND regexp_full_match(concat_ws(',', '', f[4], f[11]), '(,[+-]?[0-9]+)*')
  AND (f[4] IS NULL) = (venue_id IS NULL) AND (f[11] IS NULL) = (group_id IS NULL)
  AND regexp_full_match(concat_ws(',', '', f[9], f[10], f[14], f[15]),
                        '(,[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)*')
