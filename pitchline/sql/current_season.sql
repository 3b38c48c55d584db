-- current_season: The earliest season that is not completed; one row, NULL when none.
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
)
SELECT (SELECT season_id FROM current) AS season_id
