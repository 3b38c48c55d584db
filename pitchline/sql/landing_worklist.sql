-- landing_worklist: Everything the next run must fetch, each list ranked in its own order.
SELECT 'season' AS feed, CAST(season_code AS VARCHAR) AS item,
       CAST(row_number() OVER (ORDER BY position, season_code) AS INTEGER) AS rank
FROM (WITH home_pages AS (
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
valid_days AS (
    SELECT * FROM calendar_rows
    WHERE number BETWEEN 1 AND 38
      AND season_year_start BETWEEN 1980 AND 2050
      AND status IN ('completed', 'ongoing', 'upcoming')
),
days AS (
    SELECT season_code_serie_a_api, season_year_start, code_serie_a_api, number, status
    FROM valid_days
    QUALIFY row_number() OVER (
        PARTITION BY season_year_start, number
        ORDER BY ingest_seq DESC, row_pos DESC, season_code_serie_a_api DESC, code_serie_a_api DESC, status DESC) = 1
),
seasons AS (
    SELECT 'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') AS season_id,
           'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') || '-'
               || lpad(CAST((season_year_start + 1) % 100 AS VARCHAR), 2, '0') AS display_name,
           season_code_serie_a_api AS code_serie_a_api,
           season_year_start AS year_start,
           season_year_start + 1 AS year_end,
           CASE WHEN bool_and(status = 'completed') THEN 'completed'
                WHEN bool_and(status = 'upcoming') THEN 'upcoming'
                ELSE 'ongoing' END AS status
    FROM days
    GROUP BY season_code_serie_a_api, season_year_start
),
earliest AS (
    SELECT CASE WHEN (SELECT count(*) FROM seasons) = 0
                THEN (SELECT CAST(max(value) AS INTEGER) FROM bonus_weights WHERE key = 'include_seasons_from_year')
                ELSE (SELECT min(year_start) FROM seasons WHERE status = 'ongoing') END AS year
)
SELECT season_year_start, season_code, position
FROM newest_list
WHERE season_year_start >= (SELECT year FROM earliest))
UNION ALL
SELECT 'match_day', match_day_id, CAST(row_number() OVER (ORDER BY match_day_id) AS INTEGER)
FROM (WITH valid_days AS (
    SELECT * FROM calendar_rows
    WHERE number BETWEEN 1 AND 38
      AND season_year_start BETWEEN 1980 AND 2050
      AND status IN ('completed', 'ongoing', 'upcoming')
),
days AS (
    SELECT season_code_serie_a_api, season_year_start, code_serie_a_api, number, status
    FROM valid_days
    QUALIFY row_number() OVER (
        PARTITION BY season_year_start, number
        ORDER BY ingest_seq DESC, row_pos DESC, season_code_serie_a_api DESC, code_serie_a_api DESC, status DESC) = 1
),
seasons AS (
    SELECT 'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') AS season_id,
           'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') || '-'
               || lpad(CAST((season_year_start + 1) % 100 AS VARCHAR), 2, '0') AS display_name,
           season_code_serie_a_api AS code_serie_a_api,
           season_year_start AS year_start,
           season_year_start + 1 AS year_end,
           CASE WHEN bool_and(status = 'completed') THEN 'completed'
                WHEN bool_and(status = 'upcoming') THEN 'upcoming'
                ELSE 'ongoing' END AS status
    FROM days
    GROUP BY season_code_serie_a_api, season_year_start
),
match_days AS (
    SELECT s.season_id || 'M' || lpad(CAST(d.number AS VARCHAR), 2, '0') AS match_day_id,
           s.season_id,
           s.display_name || ' MD' || lpad(CAST(d.number AS VARCHAR), 2, '0') AS display_name,
           d.code_serie_a_api,
           d.number,
           d.status
    FROM days d
    JOIN seasons s ON d.season_code_serie_a_api = s.code_serie_a_api
),
valid_matches AS (
    SELECT * FROM match_rows
    WHERE NOT coalesce(NOT regexp_full_match(match_day_id, 'S[0-9]{2}M[0-9]{2}'), false)
      AND NOT coalesce(duration_minutes NOT BETWEEN 0 AND 120, false)
      AND NOT coalesce(home_goals < 0 OR home_penalty_goals < 0 OR away_goals < 0 OR away_penalty_goals < 0, false)
      AND NOT coalesce(ingest_seq IS NULL OR row_pos IS NULL OR match_day_id IS NULL OR match_code_serie_a_api IS NULL OR home_team_id IS NULL OR home_team_name IS NULL OR home_goals IS NULL OR home_penalty_goals IS NULL OR home_schema IS NULL OR home_coach_code_serie_a_api IS NULL OR home_coach_surname IS NULL OR away_team_id IS NULL OR away_team_name IS NULL OR away_goals IS NULL OR away_penalty_goals IS NULL OR away_schema IS NULL OR away_coach_code_serie_a_api IS NULL OR away_coach_surname IS NULL OR status IS NULL OR date IS NULL OR time IS NULL OR time_zone IS NULL, false)
      AND NOT coalesce(status NOT IN ('completed', 'ongoing', 'upcoming'), false)
      AND NOT coalesce(length(home_team_id) <> 3 OR length(away_team_id) <> 3, false)
      AND NOT coalesce(NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
      AND NOT coalesce(time_zone <> 'UTC+2', false)
),
matches AS (
    SELECT match_day_id, home_team_id, match_code_serie_a_api, home_team_name, home_goals, home_penalty_goals, home_schema, home_coach_code_serie_a_api, home_coach_name, home_coach_surname, away_team_id, away_team_name, away_goals, away_penalty_goals, away_schema, away_coach_code_serie_a_api, away_coach_name, away_coach_surname, status, date, time, time_zone, duration_minutes
    FROM valid_matches
    QUALIFY row_number() OVER (PARTITION BY match_day_id, home_team_id ORDER BY ingest_seq DESC, row_pos DESC) = 1
)
SELECT match_day_id, min(code_serie_a_api) AS code_serie_a_api
FROM match_days
WHERE status = 'ongoing'
   OR (status = 'completed' AND match_day_id NOT IN (SELECT match_day_id FROM matches))
GROUP BY match_day_id
ORDER BY match_day_id
LIMIT 380)
UNION ALL
SELECT 'prices', season_id, CAST(row_number() OVER (ORDER BY year_start DESC, season_id) AS INTEGER)
FROM (WITH valid_days AS (
    SELECT * FROM calendar_rows
    WHERE number BETWEEN 1 AND 38
      AND season_year_start BETWEEN 1980 AND 2050
      AND status IN ('completed', 'ongoing', 'upcoming')
),
days AS (
    SELECT season_code_serie_a_api, season_year_start, code_serie_a_api, number, status
    FROM valid_days
    QUALIFY row_number() OVER (
        PARTITION BY season_year_start, number
        ORDER BY ingest_seq DESC, row_pos DESC, season_code_serie_a_api DESC, code_serie_a_api DESC, status DESC) = 1
),
seasons AS (
    SELECT 'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') AS season_id,
           'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') || '-'
               || lpad(CAST((season_year_start + 1) % 100 AS VARCHAR), 2, '0') AS display_name,
           season_code_serie_a_api AS code_serie_a_api,
           season_year_start AS year_start,
           season_year_start + 1 AS year_end,
           CASE WHEN bool_and(status = 'completed') THEN 'completed'
                WHEN bool_and(status = 'upcoming') THEN 'upcoming'
                ELSE 'ongoing' END AS status
    FROM days
    GROUP BY season_code_serie_a_api, season_year_start
),
valid_prices AS (
    SELECT * FROM price_rows
    WHERE NOT coalesce(role NOT IN ('G', 'D', 'M', 'A'), false)
      AND NOT coalesce(price_initial < 0, false)
      AND NOT coalesce(price_current < 0 OR price_current <> floor(price_current), false)
),
snapshots AS (
    SELECT load_ts, season_id, team_id, name, code_fpi, role, price_initial, price_current
    FROM valid_prices
    QUALIFY row_number() OVER (
        PARTITION BY load_ts, code_fpi
        ORDER BY team_id DESC NULLS LAST, name DESC NULLS LAST, price_current DESC NULLS LAST,
                 season_id DESC NULLS LAST, role DESC NULLS LAST, price_initial DESC NULLS LAST) = 1
)
SELECT year_start, season_id,
       CAST(year_start AS VARCHAR) || '-' || lpad(CAST((year_start + 1) % 100 AS VARCHAR), 2, '0') AS season_tag
FROM seasons
WHERE year_start >= 2015
  AND (status <> 'completed' OR season_id NOT IN (SELECT season_id FROM snapshots))
ORDER BY year_start DESC, season_id
LIMIT 37)
UNION ALL
SELECT 'grades', match_day_id, CAST(row_number() OVER (ORDER BY year_start DESC, number, match_day_id) AS INTEGER)
FROM (WITH valid_days AS (
    SELECT * FROM calendar_rows
    WHERE number BETWEEN 1 AND 38
      AND season_year_start BETWEEN 1980 AND 2050
      AND status IN ('completed', 'ongoing', 'upcoming')
),
days AS (
    SELECT season_code_serie_a_api, season_year_start, code_serie_a_api, number, status
    FROM valid_days
    QUALIFY row_number() OVER (
        PARTITION BY season_year_start, number
        ORDER BY ingest_seq DESC, row_pos DESC, season_code_serie_a_api DESC, code_serie_a_api DESC, status DESC) = 1
),
seasons AS (
    SELECT 'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') AS season_id,
           'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') || '-'
               || lpad(CAST((season_year_start + 1) % 100 AS VARCHAR), 2, '0') AS display_name,
           season_code_serie_a_api AS code_serie_a_api,
           season_year_start AS year_start,
           season_year_start + 1 AS year_end,
           CASE WHEN bool_and(status = 'completed') THEN 'completed'
                WHEN bool_and(status = 'upcoming') THEN 'upcoming'
                ELSE 'ongoing' END AS status
    FROM days
    GROUP BY season_code_serie_a_api, season_year_start
),
match_days AS (
    SELECT s.season_id || 'M' || lpad(CAST(d.number AS VARCHAR), 2, '0') AS match_day_id,
           s.season_id,
           s.display_name || ' MD' || lpad(CAST(d.number AS VARCHAR), 2, '0') AS display_name,
           d.code_serie_a_api,
           d.number,
           d.status
    FROM days d
    JOIN seasons s ON d.season_code_serie_a_api = s.code_serie_a_api
),
valid_grades AS (
    SELECT * FROM grade_rows
    WHERE NOT coalesce(code_fpi IS NULL, false)
      AND NOT coalesce(goals_scored < 0 OR goals_conceded < 0 OR own_goals < 0 OR penalties_scored < 0 OR penalties_missed < 0 OR penalties_saved < 0 OR assists < 0, false)
      AND NOT coalesce(NOT regexp_full_match(match_day_id, 'S[0-9]{2}M[0-9]{2}'), false)
      AND NOT coalesce(yellow_card NOT IN (0, 1) OR red_card NOT IN (0, 1) OR subbed_in NOT IN (0, 1) OR subbed_out NOT IN (0, 1), false)
      AND NOT coalesce(fantacalcio_punto_it_grade NOT BETWEEN 0 AND 10 OR italia_grade NOT BETWEEN 0 AND 10 OR statistical_grade NOT BETWEEN 0 AND 10, false)
      AND NOT coalesce(ingest_seq IS NULL OR row_pos IS NULL OR match_day_id IS NULL OR team_name IS NULL OR name IS NULL OR role IS NULL OR fantacalcio_punto_it_grade IS NULL OR fantacalcio_punto_it_fanta_grade IS NULL OR italia_grade IS NULL OR italia_fanta_grade IS NULL OR statistical_grade IS NULL OR statistical_fanta_grade IS NULL OR goals_scored IS NULL OR goals_conceded IS NULL OR own_goals IS NULL OR penalties_scored IS NULL OR penalties_missed IS NULL OR penalties_saved IS NULL OR assists IS NULL OR yellow_card IS NULL OR red_card IS NULL OR subbed_in IS NULL OR subbed_out IS NULL, false)
      AND NOT coalesce(role NOT IN ('G', 'D', 'M', 'A'), false)
),
grades AS (
    SELECT match_day_id, team_name, code_fpi, name, role, fantacalcio_punto_it_grade, fantacalcio_punto_it_fanta_grade, italia_grade, italia_fanta_grade, statistical_grade, statistical_fanta_grade, goals_scored, goals_conceded, own_goals, penalties_scored, penalties_missed, penalties_saved, assists, yellow_card, red_card, subbed_in, subbed_out, ingest_seq
    FROM valid_grades
    QUALIFY row_number() OVER (
        PARTITION BY match_day_id, team_name, code_fpi
        ORDER BY ingest_seq DESC, row_pos DESC, name DESC NULLS LAST, role DESC NULLS LAST, fantacalcio_punto_it_grade DESC NULLS LAST, fantacalcio_punto_it_fanta_grade DESC NULLS LAST, italia_grade DESC NULLS LAST, italia_fanta_grade DESC NULLS LAST, statistical_grade DESC NULLS LAST, statistical_fanta_grade DESC NULLS LAST, goals_scored DESC NULLS LAST, goals_conceded DESC NULLS LAST, own_goals DESC NULLS LAST, penalties_scored DESC NULLS LAST, penalties_missed DESC NULLS LAST, penalties_saved DESC NULLS LAST, assists DESC NULLS LAST, yellow_card DESC NULLS LAST, red_card DESC NULLS LAST, subbed_in DESC NULLS LAST, subbed_out DESC NULLS LAST) = 1
),
per_day AS (
    SELECT match_day_id, count(DISTINCT team_name) AS teams, count(DISTINCT code_fpi) AS players, count(*) AS rows
    FROM grades GROUP BY match_day_id
),
counts AS (
    SELECT d.match_day_id, s.year_start, d.number,
           coalesce(p.teams, 0) AS teams, coalesce(p.players, 0) AS players, coalesce(p.rows, 0) AS rows
    FROM match_days d
    JOIN seasons s ON d.season_id = s.season_id
    LEFT JOIN per_day p ON d.match_day_id = p.match_day_id
    WHERE d.status = 'completed' AND s.year_start >= 2015
)
SELECT year_start, number, match_day_id,
       CAST(year_start AS VARCHAR) || '-' || lpad(CAST((year_start + 1) % 100 AS VARCHAR), 2, '0') AS season_tag,
       teams, players
FROM counts
WHERE teams < 20 OR players < 240
ORDER BY year_start DESC, number, match_day_id
LIMIT 1)
