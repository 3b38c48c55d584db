-- extract_matches: Cleaned match records of every readable match-day page with known statuses, after manual fixes.
WITH match_json AS (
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
)
SELECT page_id, position, match_day_id, match_code_serie_a_api, home_team_id, home_team_name, home_goals, home_penalty_goals, home_schema, home_coach_name, home_coach_surname, away_team_id, away_team_name, away_goals, away_penalty_goals, away_schema, away_coach_name, away_coach_surname, status, date, time, duration_minutes
FROM cleaned
WHERE page_id NOT IN (SELECT page_id FROM cleaned WHERE status IS NULL)
