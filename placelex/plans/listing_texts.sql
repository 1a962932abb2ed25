-- One row per listing and text field.
SELECT row_id, 'event_name' AS field, event_name AS text FROM event_listings
UNION ALL SELECT row_id, 'group_name', group_name FROM event_listings
UNION ALL SELECT row_id, 'description', description FROM event_listings
