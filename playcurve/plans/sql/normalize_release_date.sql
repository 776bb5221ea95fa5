-- Each staged release text with the first day of the period that it names.
SELECT load_seq, appid, release_text,
    CASE WHEN release_text NOT LIKE '%0000' THEN try_strptime(
        CASE
            WHEN regexp_full_match(words, '[0-9]{4}') THEN 'Jan 1, ' || words
            WHEN regexp_full_match(words, 'Q[1-4] [0-9]{4}')
                THEN ['Jan', 'Apr', 'Jul', 'Oct'][words[2]::INT] || ' 1, ' || words[4:]
            WHEN regexp_full_match(words, '[A-Za-z]+ [0-9]{4}')
                THEN strftime(try_strptime(words, '%B %Y'), '%b 1, ') || right(words, 4)
            WHEN regexp_full_match(words, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN words
        END, '%b %d, %Y')::DATE
    END AS release_date
FROM (
    SELECT load_seq, appid, release_date AS release_text,
        regexp_replace(release_date, '[[:space:]]+', ' ', 'g') AS words
    FROM app_details
)
