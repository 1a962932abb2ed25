WITH event_listings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM {{event_csv_load}})
SELECT * FROM {{word_city_lists}} WHERE rank <= 6
