-- The staging row of each successful reviews payload.
-- uses: json_payloads
SELECT fetch_seq, appid,
    (document ->> '$.query_summary.num_reviews')::INT AS num_reviews,
    (document ->> '$.query_summary.review_score')::INT AS review_score,
    (document ->> '$.query_summary.total_positive')::INT AS total_positive,
    (document ->> '$.query_summary.total_negative')::INT AS total_negative,
    (document ->> '$.query_summary.total_reviews')::INT AS total_reviews
FROM json_payloads
WHERE source = 'reviews' AND appid IS NOT NULL AND (document ->> 'success') IN ('1', 'true')
