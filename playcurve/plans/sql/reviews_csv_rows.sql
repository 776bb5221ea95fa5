-- The typed rows of the review file.
-- uses: checked_records
SELECT record_seq, fields[1]::BIGINT AS appid, fields[2]::INT AS num_reviews,
    fields[3]::INT AS review_score, fields[4]::INT AS total_positive,
    fields[5]::INT AS total_negative, fields[6]::INT AS total_reviews
FROM checked_records WHERE table_name = 'app_reviews' AND loadable
