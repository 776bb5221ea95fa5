-- The first three years of the facts with their price tier.
-- uses: lifecycle_with_price
FROM lifecycle_with_price WHERE months_since_release >= 1 AND months_since_release <= 36
