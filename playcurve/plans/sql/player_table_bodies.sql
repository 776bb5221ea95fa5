-- The first tbody of the monthly table, for each answered page that has one.
SELECT fetch_seq, appid, regexp_extract(regexp_extract(
    regexp_replace(body, '(?is)<!--.*?-->|<script\b.*?</script>', '<!>', 'g'),
    '(?is)<table\s[^>]*class=["'']?([^"''>]*\s)?(?-i:common-table)["''\s>].*?</table>'
), '(?is)<tbody\b.*?</tbody>') AS tbody
FROM raw_payloads
WHERE source = 'players' AND appid IS NOT NULL AND http_status < 400 AND tbody <> ''
