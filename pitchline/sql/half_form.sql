-- half_form: Per season, team and half, the record as if each half were a match.
WITH valid_matches AS (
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
newest AS (
    SELECT * FROM event_rows
    QUALIFY row_number() OVER (PARTITION BY event_code ORDER BY ingest_seq DESC, row_pos DESC) = 1
),
played AS (
    SELECT substr(m.match_day_id, 1, 3) AS season_id, m.match_day_id, m.home_team_id, m.away_team_id,
           e.minute, e.event_code, e.team_id = m.home_team_id AS at_home
    FROM matches m
    LEFT JOIN newest e ON e.match_code_serie_a_api = m.match_code_serie_a_api
        AND e.team_id IN (m.home_team_id, m.away_team_id) AND e.kind IN ('goal', 'penalty_goal', 'own_goal')
    WHERE m.status = 'completed'
),
halves AS (
    SELECT season_id, home_team_id, away_team_id, half,
           count(event_code) FILTER (WHERE at_home AND (minute > 45) = (half = 2)) AS h,
           count(event_code) FILTER (WHERE NOT at_home AND (minute > 45) = (half = 2)) AS a
    FROM played CROSS JOIN (VALUES (1), (2)) AS v(half)
    GROUP BY season_id, match_day_id, home_team_id, away_team_id, half
    HAVING count(event_code) = count(event_code) FILTER (WHERE minute BETWEEN 1 AND 90)
),
sides AS (
    SELECT season_id, home_team_id AS team_id, half, h AS f, a AS g FROM halves
    UNION ALL
    SELECT season_id, away_team_id, half, a, h FROM halves
)
SELECT season_id, team_id, half, count(*) AS matches, count(*) FILTER (WHERE f > g) AS won,
       count(*) FILTER (WHERE f = g) AS drawn, count(*) FILTER (WHERE f < g) AS lost,
       CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(g) AS BIGINT) AS goals_against
FROM sides GROUP BY season_id, team_id, half
