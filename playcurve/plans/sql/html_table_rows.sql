-- The cell texts of each row. Of the named entities, only the common ones are decoded.
-- uses: player_table_bodies
SELECT fetch_seq, appid, row_pos, [
    array_to_string([
        regexp_replace(array_to_string([
            coalesce(
                MAP {
                    '&nbsp;': chr(160), '&amp;': '&', '&lt;': '<', '&gt;': '>', '&mdash;': '—'
                }[token],
                chr(TRY_CAST(regexp_extract(token, '^&#([0-9]+);$', 1) AS INT)),
                token
            ) FOR token IN regexp_extract_all(piece, '&#?\w+;|[^&]+|&')
        ], ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        FOR piece IN regexp_split_to_array(cell, '<("[^"]*"|[^>"])*>')
    ], '')
    FOR cell IN regexp_extract_all(table_row, '(?is)<td\b.*?</td>')
] AS cells
FROM (
    SELECT fetch_seq, appid, unnest(table_rows) AS table_row,
        unnest(range(len(table_rows)))::INT AS row_pos
    FROM (
        SELECT *, regexp_extract_all(tbody, '(?is)<tr\b.*?</tr>') AS table_rows
        FROM player_table_bodies
    )
)
