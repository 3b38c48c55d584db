-- roster_changes: Players who joined or left between the two newest roster loads of the current season.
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
current AS (
    SELECT season_id FROM seasons
    WHERE status IN ('ongoing', 'upcoming')
    ORDER BY year_start, season_id
    LIMIT 1
),
rosters AS (
    SELECT load_ts, season_id, team_id, code_fm, name, role, value
    FROM roster_rows
    WHERE NOT coalesce(NOT (value > 0), false)
      AND NOT coalesce(role NOT IN ('G', 'D', 'M', 'A'), false)
    QUALIFY row_number() OVER (
        PARTITION BY load_ts, code_fm
        ORDER BY season_id DESC NULLS LAST, team_id DESC NULLS LAST, name DESC NULLS LAST,
                 role DESC NULLS LAST, value DESC NULLS LAST) = 1
),
of_season AS (SELECT * FROM rosters WHERE season_id IN (SELECT season_id FROM current)),
loads AS (SELECT DISTINCT load_ts FROM of_season),
l1 AS (SELECT max(load_ts) AS ts FROM loads),
l2 AS (SELECT max(load_ts) AS ts FROM loads WHERE load_ts < (SELECT ts FROM l1)),
at1 AS (SELECT * FROM of_season WHERE load_ts = (SELECT ts FROM l1)),
at2 AS (SELECT * FROM of_season WHERE load_ts = (SELECT ts FROM l2))
SELECT code_fm, 'joined' AS change, name, team_id, value FROM at1
WHERE code_fm NOT IN (SELECT code_fm FROM at2) AND (SELECT ts FROM l2) IS NOT NULL
UNION ALL
SELECT code_fm, 'left', name, team_id, value FROM at2
WHERE code_fm NOT IN (SELECT code_fm FROM at1)
