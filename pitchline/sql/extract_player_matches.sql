-- extract_player_matches: Raw per-player rows of every grades page without an unknown role.
WITH grade_pages AS (
    SELECT page_id, ingest_seq, match_day_id,
           regexp_extract_all(body, '<li class="team-table">.*?</li>') AS blocks
    FROM landed_pages
    WHERE feed = 'grades'
),
blocks AS (
    SELECT page_id, ingest_seq, match_day_id,
           unnest(blocks) AS block, unnest(generate_series(1, len(blocks))) AS block_pos
    FROM grade_pages
),
block_rows AS (
    SELECT page_id, ingest_seq, match_day_id, block_pos,
           trim(regexp_replace(regexp_extract(block, '<a class="team-name team-link[^"]*"[^>]*>(?:<meta[^>]*>)*([^<]*)</a>', 1), '[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))
               AS team_name,
           regexp_extract_all(regexp_extract(block, '<tbody>(.*)</tbody>', 1), '<tr>.*?</tr>') AS trs
    FROM blocks
),
raw_rows AS (
    SELECT page_id, ingest_seq, match_day_id, block_pos, team_name,
           unnest(trs) AS tr, unnest(generate_series(1, len(trs))) AS row_pos
    FROM block_rows
),
player_rows AS (
    SELECT *, regexp_extract(tr, '<span class="role" data-value="([^"]*)"', 1) AS role_text,
           regexp_extract_all(tr, '<div class="pill">.*?</div>') AS pills
    FROM raw_rows
    WHERE regexp_extract(tr, '<span class="role" data-value="([^"]*)"', 1) <> 'all'
),
parsed AS (
    SELECT page_id, ingest_seq, match_day_id,
           CAST(row_number() OVER (PARTITION BY page_id ORDER BY block_pos, row_pos) AS INTEGER) AS position,
           team_name,
           trim(regexp_replace(regexp_replace(regexp_extract(tr, '^<tr><td>(.*?)</td>', 1), '<[^>]*>', '', 'g'), '[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name,
           TRY_CAST(regexp_extract(regexp_extract(tr, 'class="player-name player-link" href="([^"]*)"', 1),
                                   '/([0-9]+)(/[0-9]{4}-[0-9]{2}[^/]*)?$', 1) AS BIGINT) AS code_fpi,
           CASE lower(role_text) WHEN 'p' THEN 'G' WHEN 'd' THEN 'D' WHEN 'c' THEN 'M' WHEN 'a' THEN 'A' END AS role,
           CASE WHEN regexp_matches(pills[1], 'class="player-grade" data-value="([^"]*)"') THEN regexp_extract(pills[1], 'class="player-grade" data-value="([^"]*)"', 1) END AS fpi_grade_text,
           CASE WHEN regexp_matches(pills[1], 'class="player-fanta-grade" data-value="([^"]*)"') THEN regexp_extract(pills[1], 'class="player-fanta-grade" data-value="([^"]*)"', 1) END AS fpi_fanta_text,
           CASE WHEN regexp_matches(pills[2], 'class="player-grade" data-value="([^"]*)"') THEN regexp_extract(pills[2], 'class="player-grade" data-value="([^"]*)"', 1) END AS ita_grade_text,
           CASE WHEN regexp_matches(pills[2], 'class="player-fanta-grade" data-value="([^"]*)"') THEN regexp_extract(pills[2], 'class="player-fanta-grade" data-value="([^"]*)"', 1) END AS ita_fanta_text,
           CASE WHEN regexp_matches(pills[3], 'class="player-grade" data-value="([^"]*)"') THEN regexp_extract(pills[3], 'class="player-grade" data-value="([^"]*)"', 1) END AS st_grade_text,
           CASE WHEN regexp_matches(pills[3], 'class="player-fanta-grade" data-value="([^"]*)"') THEN regexp_extract(pills[3], 'class="player-fanta-grade" data-value="([^"]*)"', 1) END AS st_fanta_text,
           TRY_CAST(trim(CASE WHEN regexp_matches(tr, '<span title="Gol segnati" data-value="([^"]*)"') THEN regexp_extract(tr, '<span title="Gol segnati" data-value="([^"]*)"', 1) END, ' ') AS INTEGER) AS open_play_goals,
           TRY_CAST(trim(CASE WHEN regexp_matches(tr, '<span title="Gol subiti" data-value="([^"]*)"') THEN regexp_extract(tr, '<span title="Gol subiti" data-value="([^"]*)"', 1) END, ' ') AS INTEGER) AS goals_conceded,
           TRY_CAST(trim(CASE WHEN regexp_matches(tr, '<span title="Autoreti" data-value="([^"]*)"') THEN regexp_extract(tr, '<span title="Autoreti" data-value="([^"]*)"', 1) END, ' ') AS INTEGER) AS own_goals,
           TRY_CAST(trim(CASE WHEN regexp_matches(tr, '<span title="Rigori segnati" data-value="([^"]*)"') THEN regexp_extract(tr, '<span title="Rigori segnati" data-value="([^"]*)"', 1) END, ' ') AS INTEGER) AS penalties_scored,
           TRY_CAST(trim(CASE WHEN regexp_matches(tr, '<span title="Rigori sbagliati" data-value="([^"]*)"') THEN regexp_extract(tr, '<span title="Rigori sbagliati" data-value="([^"]*)"', 1) END, ' ') AS INTEGER) AS penalties_missed,
           TRY_CAST(trim(CASE WHEN regexp_matches(tr, '<span title="Rigori parati" data-value="([^"]*)"') THEN regexp_extract(tr, '<span title="Rigori parati" data-value="([^"]*)"', 1) END, ' ') AS INTEGER) AS penalties_saved,
           TRY_CAST(trim(CASE WHEN regexp_matches(tr, '<span title="Assist" data-value="([^"]*)"') THEN regexp_extract(tr, '<span title="Assist" data-value="([^"]*)"', 1) END, ' ') AS INTEGER) AS assists,
           CASE WHEN contains(tr, 'yellow-card') THEN 1 ELSE 0 END AS yellow_card,
           CASE WHEN contains(tr, 'red-card') THEN 1 ELSE 0 END AS red_card,
           CASE WHEN contains(tr, 'Icona subentrato') THEN 1 ELSE 0 END AS subbed_in,
           CASE WHEN contains(tr, 'Icona sostituito') THEN 1 ELSE 0 END AS subbed_out
    FROM player_rows
)
SELECT page_id, position, match_day_id, team_name, name, code_fpi, role, fpi_grade_text, fpi_fanta_text, ita_grade_text, ita_fanta_text, st_grade_text, st_fanta_text, open_play_goals, goals_conceded, own_goals, penalties_scored, penalties_missed, penalties_saved, assists, yellow_card, red_card, subbed_in, subbed_out
FROM parsed
WHERE page_id NOT IN (SELECT page_id FROM parsed WHERE role IS NULL)
