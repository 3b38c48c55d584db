-- pending_price_seasons: Seasons from 2015 not completed or without a valid price snapshot; newest 37.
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
LIMIT 37
