-- The first three years of the facts as free or paid.
-- uses: lifecycle_with_model
FROM lifecycle_with_model WHERE months_since_release >= 1 AND months_since_release <= 36
