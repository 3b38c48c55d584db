-- keep_until_bad_page: Each landed page's validity under its feed's ingest rules, and whether its load batch keeps it.
WITH home_pages AS (
    SELECT page_id, ingest_seq, body,
           regexp_matches(body, '<select[^>]*class="hm-select"[^>]*name="season"[^>]*>') AS has_select,
           regexp_extract(body, '<select[^>]*class="hm-select"[^>]*name="season"[^>]*>(.*?)</select>', 1) AS inner_html
    FROM landed_pages
    WHERE feed = 'home'
),
options AS (
    SELECT page_id, ingest_seq,
           unnest(regexp_extract_all(inner_html, '<option[^>]*>[^<]*</option>')) AS opt,
           unnest(generate_series(1, len(regexp_extract_all(inner_html, '<option[^>]*>[^<]*</option>')))) AS position
    FROM home_pages
    WHERE has_select
),
typed_options AS (
    SELECT page_id, ingest_seq, CAST(position AS INTEGER) AS position,
           TRY_CAST(substr(regexp_extract(opt, '>([^<]*)<', 1), 1, 4) AS INTEGER) AS season_year_start,
           TRY_CAST(regexp_extract(opt, 'value="([^"]*)"', 1) AS BIGINT) AS season_code
    FROM options
),
seasons_listed AS (
    SELECT * FROM typed_options
    WHERE page_id NOT IN (SELECT page_id FROM typed_options WHERE season_year_start IS NULL OR season_code IS NULL)
),
newest_list AS (
    SELECT position, season_year_start, season_code
    FROM seasons_listed
    WHERE page_id = (SELECT page_id FROM landed_pages WHERE feed = 'home' ORDER BY ingest_seq DESC, page_id DESC LIMIT 1)
),
listed_codes AS (
    SELECT season_code, min(season_year_start) AS season_year_start FROM newest_list GROUP BY season_code
),
season_json AS (
    SELECT page_id, ingest_seq, season_code, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END, false) AS readable
    FROM landed_pages
    WHERE feed = 'season'
),
season_entries AS (
    SELECT p.page_id, p.ingest_seq, p.season_code, CAST(e.key AS INTEGER) + 1 AS position,
           TRY_CAST(json_extract_string(e.value, '$.id_category') AS BIGINT) AS code_serie_a_api,
           TRY_CAST(json_extract_string(e.value, '$.description') AS INTEGER) AS number,
           CASE json_extract_string(e.value, '$.category_status')
               WHEN 'PLAYED' THEN 'completed' WHEN 'LIVE' THEN 'ongoing'
               WHEN 'TO BE PLAYED' THEN 'upcoming' WHEN 'POSTPONED' THEN 'upcoming' END AS status
    FROM (SELECT * FROM season_json WHERE readable) p, json_each(p.body, '$.data') e
),
season_pages AS (
    SELECT s.page_id, s.ingest_seq, s.readable, l.season_year_start,
           coalesce(bool_or(e.status IS NULL), false) AS bad_status,
           coalesce(bool_or(e.code_serie_a_api IS NULL OR e.number IS NULL), false) AS bad_field,
           coalesce(bool_or(e.number NOT BETWEEN 1 AND 38), false) AS bad_number
    FROM season_json s
    LEFT JOIN listed_codes l ON s.season_code = l.season_code
    LEFT JOIN season_entries e ON s.page_id = e.page_id
    GROUP BY s.page_id, s.ingest_seq, s.readable, l.season_year_start
),
match_json AS (
    SELECT page_id, ingest_seq, match_day_id, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END, false) AS readable
    FROM landed_pages
    WHERE feed = 'match_day'
),
entries AS (
    SELECT p.page_id, p.ingest_seq, p.match_day_id, CAST(e.key AS INTEGER) + 1 AS position, e.value AS entry,
           TRY_CAST(json_extract_string(e.value, '$.match_id') AS BIGINT) AS fix_key
    FROM (SELECT * FROM match_json WHERE readable) p, json_each(p.body, '$.data') e
),
fixes AS (
    SELECT match_id,
           max(value) FILTER (WHERE field = 'match_id') AS x_match_id,
           max(value) FILTER (WHERE field = 'match_status') AS x_match_status,
           max(value) FILTER (WHERE field = 'date_time') AS x_date_time,
           max(value) FILTER (WHERE field = 'match_hm') AS x_match_hm,
           max(value) FILTER (WHERE field = 'minutes_played') AS x_minutes_played,
           max(value) FILTER (WHERE field = 'home_team_short_name') AS x_home_team_short_name,
           max(value) FILTER (WHERE field = 'home_team_name') AS x_home_team_name,
           max(value) FILTER (WHERE field = 'home_goal') AS x_home_goal,
           max(value) FILTER (WHERE field = 'home_penalty_goal') AS x_home_penalty_goal,
           max(value) FILTER (WHERE field = 'home_schema') AS x_home_schema,
           max(value) FILTER (WHERE field = 'home_coach_id') AS x_home_coach_id,
           max(value) FILTER (WHERE field = 'home_coach_name') AS x_home_coach_name,
           max(value) FILTER (WHERE field = 'home_coach_surname') AS x_home_coach_surname,
           max(value) FILTER (WHERE field = 'away_team_short_name') AS x_away_team_short_name,
           max(value) FILTER (WHERE field = 'away_team_name') AS x_away_team_name,
           max(value) FILTER (WHERE field = 'away_goal') AS x_away_goal,
           max(value) FILTER (WHERE field = 'away_penalty_goal') AS x_away_penalty_goal,
           max(value) FILTER (WHERE field = 'away_schema') AS x_away_schema,
           max(value) FILTER (WHERE field = 'away_coach_id') AS x_away_coach_id,
           max(value) FILTER (WHERE field = 'away_coach_name') AS x_away_coach_name,
           max(value) FILTER (WHERE field = 'away_coach_surname') AS x_away_coach_surname
    FROM match_fixes
    GROUP BY match_id
),
patched AS (
    SELECT e.*, f.* EXCLUDE (match_id)
    FROM entries e LEFT JOIN fixes f ON e.fix_key = f.match_id
),
cleaned AS (
    SELECT page_id, ingest_seq, position, match_day_id,
           TRY_CAST(coalesce(x_match_id, json_extract_string(entry, '$.match_id')) AS BIGINT) AS match_code_serie_a_api,
           coalesce(x_home_team_short_name, json_extract_string(entry, '$.home_team_short_name')) AS home_team_id,
           CASE WHEN coalesce(x_home_team_name, json_extract_string(entry, '$.home_team_name')) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(coalesce(x_home_team_name, json_extract_string(entry, '$.home_team_name')), '(\p{L}+|\P{L}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END AS home_team_name,
           TRY_CAST(trim(coalesce(x_home_goal, json_extract_string(entry, '$.home_goal'))) AS INTEGER) AS home_goals,
           TRY_CAST(trim(coalesce(x_home_penalty_goal, json_extract_string(entry, '$.home_penalty_goal'))) AS INTEGER) AS home_penalty_goals,
           replace(coalesce(x_home_schema, json_extract_string(entry, '$.home_schema')), ' ', '') AS home_schema,
           TRY_CAST(coalesce(x_home_coach_id, json_extract_string(entry, '$.home_coach_id')) AS BIGINT) AS home_coach_code_serie_a_api,
           CASE WHEN coalesce(x_home_coach_name, json_extract_string(entry, '$.home_coach_name')) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(coalesce(x_home_coach_name, json_extract_string(entry, '$.home_coach_name')), '(\p{L}+|\P{L}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END AS home_coach_name,
           CASE WHEN coalesce(x_home_coach_surname, json_extract_string(entry, '$.home_coach_surname')) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(coalesce(x_home_coach_surname, json_extract_string(entry, '$.home_coach_surname')), '(\p{L}+|\P{L}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END AS home_coach_surname,
           coalesce(x_away_team_short_name, json_extract_string(entry, '$.away_team_short_name')) AS away_team_id,
           CASE WHEN coalesce(x_away_team_name, json_extract_string(entry, '$.away_team_name')) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(coalesce(x_away_team_name, json_extract_string(entry, '$.away_team_name')), '(\p{L}+|\P{L}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END AS away_team_name,
           TRY_CAST(trim(coalesce(x_away_goal, json_extract_string(entry, '$.away_goal'))) AS INTEGER) AS away_goals,
           TRY_CAST(trim(coalesce(x_away_penalty_goal, json_extract_string(entry, '$.away_penalty_goal'))) AS INTEGER) AS away_penalty_goals,
           replace(coalesce(x_away_schema, json_extract_string(entry, '$.away_schema')), ' ', '') AS away_schema,
           TRY_CAST(coalesce(x_away_coach_id, json_extract_string(entry, '$.away_coach_id')) AS BIGINT) AS away_coach_code_serie_a_api,
           CASE WHEN coalesce(x_away_coach_name, json_extract_string(entry, '$.away_coach_name')) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(coalesce(x_away_coach_name, json_extract_string(entry, '$.away_coach_name')), '(\p{L}+|\P{L}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END AS away_coach_name,
           CASE WHEN coalesce(x_away_coach_surname, json_extract_string(entry, '$.away_coach_surname')) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(coalesce(x_away_coach_surname, json_extract_string(entry, '$.away_coach_surname')), '(\p{L}+|\P{L}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END AS away_coach_surname,
           CASE coalesce(x_match_status, json_extract_string(entry, '$.match_status')) WHEN '0' THEN 'upcoming' WHEN '1' THEN 'ongoing' WHEN '2' THEN 'completed' END
               AS status,
           TRY_CAST(substr(coalesce(x_date_time, json_extract_string(entry, '$.date_time')), 1, 10) AS DATE) AS date,
           coalesce(x_match_hm, json_extract_string(entry, '$.match_hm')) AS time,
           'UTC+2' AS time_zone,
           CASE WHEN TRY_CAST(trim(split_part(coalesce(x_minutes_played, json_extract_string(entry, '$.minutes_played')), '''', 1)) AS INTEGER) + 1 <= 120 THEN TRY_CAST(trim(split_part(coalesce(x_minutes_played, json_extract_string(entry, '$.minutes_played')), '''', 1)) AS INTEGER) + 1 END AS duration_minutes
    FROM patched
),
entry_checks AS (
    SELECT page_id, bool_or(status IS NULL) AS bad_status,
           bool_or(coalesce(NOT regexp_full_match(match_day_id, 'S[0-9]{2}M[0-9]{2}'), false) OR coalesce(duration_minutes NOT BETWEEN 0 AND 120, false) OR coalesce(home_goals < 0 OR home_penalty_goals < 0 OR away_goals < 0 OR away_penalty_goals < 0, false) OR coalesce(status NOT IN ('completed', 'ongoing', 'upcoming'), false) OR coalesce(length(home_team_id) <> 3 OR length(away_team_id) <> 3, false) OR coalesce(NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) OR coalesce(time_zone <> 'UTC+2', false) OR coalesce(match_day_id IS NULL OR match_code_serie_a_api IS NULL OR home_team_id IS NULL OR home_team_name IS NULL OR home_goals IS NULL OR home_penalty_goals IS NULL OR home_schema IS NULL OR home_coach_code_serie_a_api IS NULL OR home_coach_surname IS NULL OR away_team_id IS NULL OR away_team_name IS NULL OR away_goals IS NULL OR away_penalty_goals IS NULL OR away_schema IS NULL OR away_coach_code_serie_a_api IS NULL OR away_coach_surname IS NULL OR status IS NULL OR date IS NULL OR time IS NULL OR time_zone IS NULL, false)) AS bad_rule
    FROM cleaned GROUP BY page_id
),
price_pages AS (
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
),
grade_pages AS (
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
grade_verdict AS (
    SELECT g.page_id, g.ingest_seq,
           coalesce(count(*) FILTER (WHERE i.italia_grade IS NOT NULL), 0) = 0
           OR coalesce(bool_or(i.role IS NULL OR i.code_fpi IS NULL), false)
           OR coalesce(bool_or((i.fpi_grade_text IS NOT NULL AND TRY_CAST(replace(i.fpi_grade_text, ',', '.') AS DOUBLE) IS NULL) OR (i.fpi_fanta_text IS NOT NULL AND TRY_CAST(replace(i.fpi_fanta_text, ',', '.') AS DOUBLE) IS NULL) OR (i.ita_grade_text IS NOT NULL AND TRY_CAST(replace(i.ita_grade_text, ',', '.') AS DOUBLE) IS NULL) OR (i.ita_fanta_text IS NOT NULL AND TRY_CAST(replace(i.ita_fanta_text, ',', '.') AS DOUBLE) IS NULL) OR (i.st_grade_text IS NOT NULL AND TRY_CAST(replace(i.st_grade_text, ',', '.') AS DOUBLE) IS NULL) OR (i.st_fanta_text IS NOT NULL AND TRY_CAST(replace(i.st_fanta_text, ',', '.') AS DOUBLE) IS NULL)), false)
           OR coalesce(bool_or(i.italia_grade IS NOT NULL AND (i.goals_scored IS NULL OR i.goals_scored < 0 OR i.goals_conceded IS NULL OR i.goals_conceded < 0 OR i.own_goals IS NULL OR i.own_goals < 0 OR i.penalties_scored IS NULL OR i.penalties_scored < 0 OR i.penalties_missed IS NULL OR i.penalties_missed < 0 OR i.penalties_saved IS NULL OR i.penalties_saved < 0 OR i.assists IS NULL OR i.assists < 0 OR i.fantacalcio_punto_it_grade NOT BETWEEN 0 AND 10 OR i.italia_grade NOT BETWEEN 0 AND 10 OR i.statistical_grade NOT BETWEEN 0 AND 10 OR i.team_name IS NULL OR i.name IS NULL OR NOT coalesce(regexp_full_match(i.match_day_id, 'S[0-9]{2}M[0-9]{2}'), false))), false) AS invalid
    FROM grade_pages g LEFT JOIN imputed i ON g.page_id = i.page_id
    GROUP BY g.page_id, g.ingest_seq
),
roster_pages AS (
    SELECT page_id, load_ts, season_id, body
    FROM landed_pages
    WHERE feed = 'roster'
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.players') = 'ARRAY' END, false)
),
roster_entries AS (
    SELECT p.page_id, p.load_ts, p.season_id, CAST(e.key AS INTEGER) + 1 AS position, e.value AS entry
    FROM roster_pages p, json_each(p.body, '$.players') e
),
roster_typed AS (
    SELECT page_id, position, load_ts, season_id,
           upper(substr(json_extract_string(entry, '$.team'), 1, 3)) AS team_id,
           TRY_CAST(json_extract_string(entry, '$.id') AS BIGINT) AS code_fm,
           json_extract_string(entry, '$.name') AS name,
           CASE lower(json_extract_string(entry, '$.role'))
               WHEN 'p' THEN 'G' WHEN 'd' THEN 'D' WHEN 'c' THEN 'M' WHEN 'a' THEN 'A' END AS role,
           TRY_CAST(json_extract_string(entry, '$.value') AS INTEGER) AS value
    FROM roster_entries
),
roster_all AS (
    SELECT page_id, ingest_seq,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.players') = 'ARRAY' END, false) AS readable
    FROM landed_pages
    WHERE feed = 'roster'
),
verdicts AS (
    SELECT h.page_id, h.ingest_seq, 'home' AS feed,
           NOT h.has_select OR h.page_id IN (
               SELECT page_id FROM typed_options WHERE season_year_start IS NULL OR season_code IS NULL) AS invalid
    FROM home_pages h
    UNION ALL
    SELECT page_id, ingest_seq, 'season',
           NOT readable OR bad_status OR bad_field OR bad_number OR season_year_start IS NULL
    FROM season_pages
    UNION ALL
    SELECT m.page_id, m.ingest_seq, 'match_day',
           NOT m.readable OR m.page_id IN (SELECT page_id FROM entry_checks WHERE bad_status OR bad_rule)
    FROM match_json m
    UNION ALL
    SELECT page_id, ingest_seq, 'prices', no_rows OR bad_role OR bad_number OR bad_strict
    FROM price_checks
    UNION ALL
    SELECT page_id, ingest_seq, 'grades', invalid FROM grade_verdict
    UNION ALL
    SELECT r.page_id, r.ingest_seq, 'roster',
           NOT r.readable OR r.page_id IN (SELECT page_id FROM roster_typed
               WHERE role IS NULL OR code_fm IS NULL OR NOT coalesce(value > 0, false) OR team_id IS NULL)
    FROM roster_all r
),
first_bad AS (
    SELECT ingest_seq, feed, min(page_id) AS first_bad FROM verdicts WHERE invalid GROUP BY ingest_seq, feed
)
SELECT v.page_id, v.ingest_seq, v.feed, v.invalid, f.first_bad IS NULL OR v.page_id < f.first_bad AS kept
FROM verdicts v
LEFT JOIN first_bad f ON v.ingest_seq = f.ingest_seq AND v.feed = f.feed
