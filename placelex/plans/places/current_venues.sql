SELECT * FROM {{keyed_listings}}
WHERE venue_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY crawled_at DESC, row_id DESC) = 1
