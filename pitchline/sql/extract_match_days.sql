-- extract_match_days: Match days of every valid season page, season year from the newest home page's list.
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
season_json AS (
    SELECT page_id, ingest_seq, season_code, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END, false) AS readable
    FROM landed_pages
    WHERE feed = 'season'
),
season_entries AS (
    SELECT p.page_id, p.ingest_seq, p.season_code, CAST(e.key AS INTEGER) + 1 AS position,
           TRY_CAST(json_extract_string(e.value, '$.id_category') AS BIGINT) AS code_serie_a_api,
           TRY_CAST(json_extract_string(e.value, '$.description') AS INTEGER) AS number,
           CASE json_extract_string(e.value, '$.category_status')
               WHEN 'PLAYED' THEN 'completed' WHEN 'LIVE' THEN 'ongoing'
               WHEN 'TO BE PLAYED' THEN 'upcoming' WHEN 'POSTPONED' THEN 'upcoming' END AS status
    FROM (SELECT * FROM season_json WHERE readable) p, json_each(p.body, '$.data') e
),
season_pages AS (
    SELECT s.page_id, s.ingest_seq, s.readable, l.season_year_start,
           coalesce(bool_or(e.status IS NULL), false) AS bad_status,
           coalesce(bool_or(e.code_serie_a_api IS NULL OR e.number IS NULL), false) AS bad_field,
           coalesce(bool_or(e.number NOT BETWEEN 1 AND 38), false) AS bad_number
    FROM season_json s
    LEFT JOIN listed_codes l ON s.season_code = l.season_code
    LEFT JOIN season_entries e ON s.page_id = e.page_id
    GROUP BY s.page_id, s.ingest_seq, s.readable, l.season_year_start
)
SELECT e.page_id, e.position, e.season_code AS season_code_serie_a_api, p.season_year_start, e.code_serie_a_api,
       e.number, e.status
FROM season_entries e
JOIN season_pages p ON e.page_id = p.page_id
WHERE p.readable AND NOT p.bad_status AND NOT p.bad_field AND p.season_year_start IS NOT NULL
