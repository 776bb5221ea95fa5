-- Facts by months since release, as free or paid.
-- uses: aged_facts
SELECT * EXCLUDE (price_bucket, release_date) FROM aged_facts
