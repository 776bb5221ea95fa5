-- The distinct studios that each app names, by role.
-- uses: latest_details
SELECT * FROM (
    SELECT appid, 'developer' AS studio_role, unnest(string_split(developers, ';')) AS studio
    FROM latest_details
    UNION SELECT appid, 'publisher', unnest(string_split(publishers, ';')) FROM latest_details
)
WHERE studio <> ''
