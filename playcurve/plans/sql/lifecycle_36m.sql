-- The first three years of the facts per genre.
-- uses: lifecycle_with_genre
FROM lifecycle_with_genre WHERE months_since_release >= 1 AND months_since_release <= 36
