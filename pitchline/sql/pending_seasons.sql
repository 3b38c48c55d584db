-- pending_seasons: Listed seasons from the earliest ongoing season on (or from the first year to load).
WITH home_pages AS (
    SELECT page_id, ingest_seq, body,
           regexp_matches(body, '<select[^>]*class="hm-select"[^>]*name="season"[^>]*>') AS has_select,
           regexp_extract(body, '<select[^>]*class="hm-select"[^>]*name="season"[^>]*>(.*?)</select>', 1) AS inner_html
    FROM landed_pages
    WHERE feed = 'home'
),
options AS (
    SELECT page_id, ingest_seq,
           unnest(regexp_extract_all(inner_html, '<option[^>]*>[^<]*</option>')) AS opt,
           unnest(generate_series(1, len(regexp_extract_all(inner_html, '<option[^>]*>[^<]*</option>')))) AS position
    FROM home_pages
    WHERE has_select
),
typed_options AS (
    SELECT page_id, ingest_seq, CAST(position AS INTEGER) AS position,
           TRY_CAST(substr(regexp_extract(opt, '>([^<]*)<', 1), 1, 4) AS INTEGER) AS season_year_start,
           TRY_CAST(regexp_extract(opt, 'value="([^"]*)"', 1) AS BIGINT) AS season_code
    FROM options
),
seasons_listed AS (
    SELECT * FROM typed_options
    WHERE page_id NOT IN (SELECT page_id FROM typed_options WHERE season_year_start IS NULL OR season_code IS NULL)
),
newest_list AS (
    SELECT position, season_year_start, season_code
    FROM seasons_listed
    WHERE page_id = (SELECT page_id FROM landed_pages WHERE feed = 'home' ORDER BY ingest_seq DESC, page_id DESC LIMIT 1)
),
listed_codes AS (
    SELECT season_code, min(season_year_start) AS season_year_start FROM newest_list GROUP BY season_code
),
valid_days AS (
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
earliest AS (
    SELECT CASE WHEN (SELECT count(*) FROM seasons) = 0
                THEN (SELECT CAST(max(value) AS INTEGER) FROM bonus_weights WHERE key = 'include_seasons_from_year')
                ELSE (SELECT min(year_start) FROM seasons WHERE status = 'ongoing') END AS year
)
SELECT season_year_start, season_code
FROM newest_list
WHERE season_year_start >= (SELECT year FROM earliest)
