-- coach_key_collisions: Distinct coaches sharing one coach id, and which one the coach dimension keeps.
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
coach_sides AS (
    SELECT home_coach_code_serie_a_api AS code_serie_a_api, home_coach_name AS name, home_coach_surname AS surname
    FROM matches
    UNION
    SELECT away_coach_code_serie_a_api, away_coach_name, away_coach_surname
    FROM matches
),
coaches AS (
    SELECT DISTINCT code_serie_a_api, name, surname,
           translate(substr(replace(replace(name, ' ', ''), '''', '') || '0000', 1, 4), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') || '-' || translate(substr(replace(replace(surname, ' ', ''), '''', '') || '0000', 1, 4), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS coach_id
    FROM coach_sides
    WHERE name IS NOT NULL
),
dm_coach AS (
    SELECT coach_id, code_serie_a_api, name, surname
    FROM coaches
    QUALIFY row_number() OVER (
        PARTITION BY coach_id ORDER BY code_serie_a_api DESC, name DESC, surname DESC NULLS LAST) = 1
),
shared AS (SELECT coach_id FROM coaches GROUP BY coach_id HAVING count(*) >= 2)
SELECT c.coach_id, c.code_serie_a_api, c.name, c.surname,
       (c.code_serie_a_api = k.code_serie_a_api AND c.name = k.name AND c.surname IS NOT DISTINCT FROM k.surname) AS kept
FROM coaches c
JOIN shared USING (coach_id)
JOIN dm_coach k USING (coach_id)
