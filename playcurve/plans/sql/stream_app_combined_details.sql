-- The core app table as it would be if staging held exactly the extracted payloads.
-- uses: app_details_extract, app_reviews_extract
WITH app_details AS (SELECT * RENAME (fetch_seq AS load_seq) FROM app_details_extract),
app_reviews AS (SELECT * RENAME (fetch_seq AS load_seq) FROM app_reviews_extract)
SELECT * FROM (
-- embeds: app_combined_details
)
