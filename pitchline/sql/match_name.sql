-- match_name: Second linkage pass on what the first left: equal team and lower-cased name.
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
current AS (
    SELECT season_id FROM seasons
    WHERE status IN ('ongoing', 'upcoming')
    ORDER BY year_start, season_id
    LIMIT 1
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
fm_valid AS (
    SELECT load_ts, season_id, team_id, code_fm, name, role, value
    FROM roster_rows
    WHERE NOT coalesce(NOT (value > 0), false)
      AND team_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_ts, code_fm
        ORDER BY season_id DESC NULLS LAST, team_id DESC NULLS LAST, name DESC NULLS LAST,
                 role DESC NULLS LAST, value DESC NULLS LAST) = 1
),
fpi_season AS (
    SELECT * FROM snapshots WHERE season_id IN (SELECT season_id FROM current)
),
fpi AS (
    SELECT team_id, code_fpi, lower(name) AS lname, role
    FROM fpi_season
    WHERE load_ts = (SELECT max(load_ts) FROM fpi_season) AND team_id IS NOT NULL
),
fm_season AS (
    SELECT * FROM fm_valid WHERE season_id IN (SELECT season_id FROM current)
),
fm AS (
    SELECT team_id, code_fm, lower(name) AS lname, role, name, load_ts
    FROM fm_season
    WHERE load_ts = (SELECT max(load_ts) FROM fm_season)
),
pass1 AS (
    SELECT a.team_id, a.code_fpi, b.code_fm
    FROM (SELECT *, row_number() OVER (PARTITION BY team_id, lname, role ORDER BY code_fpi) AS k FROM fpi) a
    JOIN (SELECT *, row_number() OVER (PARTITION BY team_id, lname, role ORDER BY code_fm) AS k FROM fm) b
      ON a.team_id = b.team_id AND a.lname = b.lname AND a.role = b.role AND a.k = b.k
),
fpi1 AS (SELECT * FROM fpi WHERE code_fpi NOT IN (SELECT code_fpi FROM pass1)),
fm1 AS (SELECT * FROM fm WHERE code_fm NOT IN (SELECT code_fm FROM pass1)),
pass2 AS (
    SELECT a.team_id, a.code_fpi, b.code_fm
    FROM (SELECT *, row_number() OVER (PARTITION BY team_id, lname ORDER BY code_fpi) AS k FROM fpi1) a
    JOIN (SELECT *, row_number() OVER (PARTITION BY team_id, lname ORDER BY code_fm) AS k FROM fm1) b
      ON a.team_id = b.team_id AND a.lname = b.lname AND a.k = b.k
)
SELECT * FROM pass2
