-- The monthly rows of pages whose labels are all readable, with the measures as text.
-- uses: labelled_page_rows
SELECT fetch_seq, appid, row_pos, month, cells[2] AS avg_players, cells[3] AS gain,
    cells[4] AS percent_gain, cells[5] AS peak_players
FROM labelled_page_rows
QUALIFY bool_and(month IS NOT NULL) OVER (PARTITION BY fetch_seq)
