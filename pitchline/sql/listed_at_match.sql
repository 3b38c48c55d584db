-- listed_at_match: Every appearance with the price, role and team listed when it was played.
WITH valid_grades AS (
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
appearances AS (
    SELECT *, code_fpi AS player_id, translate(substr(team_name, 1, 3), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS team_id
    FROM grades
    QUALIFY row_number() OVER (
        PARTITION BY match_day_id, code_fpi, translate(substr(team_name, 1, 3), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ORDER BY team_name DESC) = 1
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
played AS (
    SELECT match_day_id, player_id, team_id,
           coalesce((SELECT min(date) FROM matches m WHERE m.match_day_id = a.match_day_id AND a.team_id IN (m.home_team_id, m.away_team_id)),
                    (SELECT min(date) FROM matches m WHERE m.match_day_id = a.match_day_id)) AS date
    FROM appearances a
)
SELECT match_day_id, player_id, p.team_id, date, load_ts, price_current, s.role AS listed_role, s.team_id AS listed_team_id
FROM played p
LEFT JOIN snapshots s ON s.code_fpi = p.player_id AND s.season_id = left(p.match_day_id, 3) AND s.load_ts < CAST(p.date AS TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY match_day_id, player_id, p.team_id ORDER BY load_ts DESC NULLS LAST) = 1
