-- head_to_head: Per season and pair of teams, their completed matches against each other.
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
pairs AS (
    SELECT d.season_id,
           least(m.home_team_id, m.away_team_id) AS team_a,
           greatest(m.home_team_id, m.away_team_id) AS team_b,
           CASE WHEN m.home_team_id < m.away_team_id THEN m.home_goals ELSE m.away_goals END AS a,
           CASE WHEN m.home_team_id < m.away_team_id THEN m.away_goals ELSE m.home_goals END AS b
    FROM matches m JOIN match_days d ON m.match_day_id = d.match_day_id
    WHERE m.status = 'completed'
)
SELECT season_id, team_a, team_b, count(*) AS played,
       count(*) FILTER (WHERE a > b) AS team_a_wins,
       count(*) FILTER (WHERE a < b) AS team_b_wins,
       count(*) FILTER (WHERE a = b) AS draws,
       CAST(sum(a) AS BIGINT) AS team_a_goals,
       CAST(sum(b) AS BIGINT) AS team_b_goals
FROM pairs
GROUP BY season_id, team_a, team_b
