-- Facts by months since release, with their price tier.
-- uses: aged_facts
SELECT * EXCLUDE (model, release_date) FROM aged_facts
