-- extract_player_prices: One record per player row of every valid price-list page.
WITH price_pages AS (
    SELECT page_id, ingest_seq, feed, load_ts, season_id,
           regexp_extract_all(body, '<tr class="player-row">.*?</tr>') AS row_html
    FROM landed_pages
    WHERE feed = 'prices'
),
price_rows_raw AS (
    SELECT page_id, ingest_seq, feed, load_ts, season_id,
           unnest(row_html) AS tr,
           unnest(generate_series(1, len(row_html))) AS position
    FROM price_pages
),
price_entries AS (
    SELECT page_id, ingest_seq, feed, load_ts, season_id, CAST(position AS INTEGER) AS position,
           trim(regexp_replace(regexp_extract(tr, '<td class="player-team">([^<]*)</td>', 1), '[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS team_id,
           trim(regexp_replace(regexp_extract(tr, '<th class="player-name"><a[^>]*>([^<]*)</a>', 1), '[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name,
           TRY_CAST(regexp_extract(regexp_extract(tr, 'href="([^"]*)"', 1),
                                   '/([0-9]+)(/[0-9]{4}-[0-9]{2}[^/]*)?$', 1) AS BIGINT) AS code_fpi,
           CASE lower(regexp_extract(tr, '<span class="role" data-value="([^"]*)"', 1))
               WHEN 'p' THEN 'G' WHEN 'd' THEN 'D' WHEN 'c' THEN 'M' WHEN 'a' THEN 'A' END AS role,
           TRY_CAST(trim(regexp_extract(tr, '<td class="player-classic-initial-price">([^<]*)</td>', 1), ' ')
                    AS INTEGER) AS price_initial,
           TRY_CAST(trim(regexp_extract(tr, '<td class="player-classic-current-price">([^<]*)</td>', 1), ' ')
                    AS DOUBLE) AS price_current
    FROM price_rows_raw
),
price_checks AS (
    SELECT p.page_id, p.ingest_seq, p.feed,
           len(p.row_html) = 0 AS no_rows,
           coalesce(bool_or(e.role IS NULL), false) AS bad_role,
           coalesce(bool_or(e.price_initial IS NULL OR e.price_current IS NULL), false) AS bad_number,
           coalesce(bool_or(e.code_fpi IS NULL OR e.price_initial < 0 OR e.price_current < 0
                            OR e.price_current <> floor(e.price_current)), false) AS bad_strict
    FROM price_pages p LEFT JOIN price_entries e ON p.page_id = e.page_id
    GROUP BY p.page_id, p.ingest_seq, p.feed, len(p.row_html)
)
SELECT page_id, position, season_id, team_id, name, code_fpi, role, price_initial, price_current
FROM price_entries
WHERE page_id IN (SELECT page_id FROM price_checks WHERE NOT (no_rows OR bad_role OR bad_number))
