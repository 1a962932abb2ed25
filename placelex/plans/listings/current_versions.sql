-- The newest listing of each event.
SELECT * FROM {{keyed_listings}}
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY crawled_at DESC, row_id DESC) = 1
