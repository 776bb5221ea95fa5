-- Once all rows have arrived, the running curves are the batch curves.
-- uses: genre_lifecycle_curve
FROM genre_lifecycle_curve
