-- ingest_grades: Staged grades from the grades pages the load-batch rule keeps; newest entry per key.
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
),
numbers AS (
    SELECT *, CASE WHEN NOT coalesce(fpi_grade_text IN ('55', '56'), false) THEN TRY_CAST(replace(fpi_grade_text, ',', '.') AS DOUBLE) END AS fpi_g,
           CASE WHEN NOT coalesce(fpi_grade_text IN ('55', '56'), false) THEN TRY_CAST(replace(fpi_fanta_text, ',', '.') AS DOUBLE) END AS fpi_f,
           CASE WHEN NOT coalesce(ita_grade_text IN ('55', '56'), false) THEN TRY_CAST(replace(ita_grade_text, ',', '.') AS DOUBLE) END AS ita_g,
           CASE WHEN NOT coalesce(ita_grade_text IN ('55', '56'), false) THEN TRY_CAST(replace(ita_fanta_text, ',', '.') AS DOUBLE) END AS ita_f,
           CASE WHEN NOT coalesce(st_grade_text IN ('55', '56'), false) THEN TRY_CAST(replace(st_grade_text, ',', '.') AS DOUBLE) END AS st_g,
           CASE WHEN NOT coalesce(st_grade_text IN ('55', '56'), false) THEN TRY_CAST(replace(st_fanta_text, ',', '.') AS DOUBLE) END AS st_f
    FROM parsed
),
ita_filled AS (
    SELECT *, CASE WHEN ita_f IS NULL OR ita_f = 0 THEN ita_g ELSE ita_f END AS ita_f2
    FROM numbers
),
imputed AS (
    SELECT *,
           CASE WHEN fpi_g IS NULL OR fpi_g = 0 THEN ita_g ELSE fpi_g END AS fantacalcio_punto_it_grade,
           CASE WHEN fpi_f IS NULL OR fpi_f = 0 THEN ita_f2 ELSE fpi_f END AS fantacalcio_punto_it_fanta_grade,
           ita_g AS italia_grade,
           ita_f2 AS italia_fanta_grade,
           CASE WHEN st_g IS NULL OR st_g = 0 THEN ita_g ELSE st_g END AS statistical_grade,
           CASE WHEN st_f IS NULL OR st_f = 0 THEN ita_f2 ELSE st_f END AS statistical_fanta_grade,
           open_play_goals + penalties_scored AS goals_scored
    FROM ita_filled
),
verdict AS (
    SELECT g.page_id, g.ingest_seq,
           coalesce(count(*) FILTER (WHERE i.italia_grade IS NOT NULL), 0) = 0
           OR coalesce(bool_or(i.role IS NULL OR i.code_fpi IS NULL), false)
           OR coalesce(bool_or((i.fpi_grade_text IS NOT NULL AND TRY_CAST(replace(i.fpi_grade_text, ',', '.') AS DOUBLE) IS NULL) OR (i.fpi_fanta_text IS NOT NULL AND TRY_CAST(replace(i.fpi_fanta_text, ',', '.') AS DOUBLE) IS NULL) OR (i.ita_grade_text IS NOT NULL AND TRY_CAST(replace(i.ita_grade_text, ',', '.') AS DOUBLE) IS NULL) OR (i.ita_fanta_text IS NOT NULL AND TRY_CAST(replace(i.ita_fanta_text, ',', '.') AS DOUBLE) IS NULL) OR (i.st_grade_text IS NOT NULL AND TRY_CAST(replace(i.st_grade_text, ',', '.') AS DOUBLE) IS NULL) OR (i.st_fanta_text IS NOT NULL AND TRY_CAST(replace(i.st_fanta_text, ',', '.') AS DOUBLE) IS NULL)), false)
           OR coalesce(bool_or(i.italia_grade IS NOT NULL AND (i.goals_scored IS NULL OR i.goals_scored < 0 OR i.goals_conceded IS NULL OR i.goals_conceded < 0 OR i.own_goals IS NULL OR i.own_goals < 0 OR i.penalties_scored IS NULL OR i.penalties_scored < 0 OR i.penalties_missed IS NULL OR i.penalties_missed < 0 OR i.penalties_saved IS NULL OR i.penalties_saved < 0 OR i.assists IS NULL OR i.assists < 0 OR i.fantacalcio_punto_it_grade NOT BETWEEN 0 AND 10 OR i.italia_grade NOT BETWEEN 0 AND 10 OR i.statistical_grade NOT BETWEEN 0 AND 10 OR i.team_name IS NULL OR i.name IS NULL OR NOT coalesce(regexp_full_match(i.match_day_id, 'S[0-9]{2}M[0-9]{2}'), false))), false) AS invalid
    FROM grade_pages g LEFT JOIN imputed i ON g.page_id = i.page_id
    GROUP BY g.page_id, g.ingest_seq
),
first_bad AS (SELECT ingest_seq, min(page_id) AS first_bad FROM verdict WHERE invalid GROUP BY ingest_seq),
kept AS (
    SELECT v.page_id FROM verdict v LEFT JOIN first_bad f ON v.ingest_seq = f.ingest_seq
    WHERE f.first_bad IS NULL OR v.page_id < f.first_bad
)
SELECT match_day_id, team_name, name, code_fpi, role, fantacalcio_punto_it_grade, fantacalcio_punto_it_fanta_grade, italia_grade, italia_fanta_grade, statistical_grade, statistical_fanta_grade, goals_scored, goals_conceded, own_goals, penalties_scored, penalties_missed, penalties_saved, assists, yellow_card, red_card, subbed_in, subbed_out
FROM imputed
WHERE italia_grade IS NOT NULL AND page_id IN (SELECT page_id FROM kept)
QUALIFY row_number() OVER (
    PARTITION BY match_day_id, team_name, code_fpi ORDER BY ingest_seq DESC, page_id DESC, position DESC) = 1
