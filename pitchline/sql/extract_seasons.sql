-- extract_seasons: Season options of every home page that has a season selector with integer years and codes.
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
)
SELECT page_id, position, season_year_start, season_code FROM seasons_listed
