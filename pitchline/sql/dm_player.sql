-- dm_player: Player names: newest price-list name, else the name on the latest graded day.
WITH valid_days AS (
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
),
candidates AS (
    SELECT code_fpi AS player_id, 1 AS source, load_ts AS ts, NULL::INTEGER AS year, NULL::INTEGER AS number, name
    FROM snapshots
    UNION ALL
    SELECT g.code_fpi, 0, NULL::TIMESTAMP, s.year_start, d.number, g.name
    FROM grades g
    LEFT JOIN match_days d ON g.match_day_id = d.match_day_id
    LEFT JOIN seasons s ON d.season_id = s.season_id
)
SELECT player_id, name
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY player_id
    ORDER BY source DESC, ts DESC NULLS LAST, year DESC NULLS LAST, number DESC NULLS LAST, name DESC) = 1
