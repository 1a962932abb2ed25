WITH texts AS {{listing_texts}}
SELECT * FROM {{text_phrases}}
