-- ingest_rosters: Roster snapshots from the roster pages the load-batch rule keeps, stamped with the current season.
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
    SELECT season_id FROM seasons WHERE status IN ('ongoing', 'upcoming') ORDER BY year_start, season_id LIMIT 1
),
roster_pages AS (
    SELECT page_id, ingest_seq, load_ts, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.players') = 'ARRAY' END, false) AS readable
    FROM landed_pages
    WHERE feed = 'roster'
),
entries AS (
    SELECT p.page_id, p.ingest_seq, p.load_ts, CAST(e.key AS INTEGER) + 1 AS position,
           upper(substr(json_extract_string(e.value, '$.team'), 1, 3)) AS team_id,
           TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) AS code_fm,
           json_extract_string(e.value, '$.name') AS name,
           CASE lower(json_extract_string(e.value, '$.role'))
               WHEN 'p' THEN 'G' WHEN 'd' THEN 'D' WHEN 'c' THEN 'M' WHEN 'a' THEN 'A' END AS role,
           TRY_CAST(json_extract_string(e.value, '$.value') AS INTEGER) AS value
    FROM (SELECT * FROM roster_pages WHERE readable) p, json_each(p.body, '$.players') e
),
verdict AS (
    SELECT p.page_id, p.ingest_seq,
           NOT p.readable
           OR coalesce(bool_or(e.role IS NULL OR e.code_fm IS NULL OR NOT coalesce(e.value > 0, false)
                               OR e.team_id IS NULL), false) AS invalid
    FROM roster_pages p LEFT JOIN entries e ON p.page_id = e.page_id
    GROUP BY p.page_id, p.ingest_seq, p.readable
),
first_bad AS (SELECT ingest_seq, min(page_id) AS first_bad FROM verdict WHERE invalid GROUP BY ingest_seq),
kept AS (
    SELECT v.page_id FROM verdict v LEFT JOIN first_bad f ON v.ingest_seq = f.ingest_seq
    WHERE f.first_bad IS NULL OR v.page_id < f.first_bad
)
SELECT load_ts, (SELECT season_id FROM current) AS season_id, team_id, code_fm, name, role, value
FROM entries
WHERE page_id IN (SELECT page_id FROM kept)
QUALIFY row_number() OVER (PARTITION BY load_ts, code_fm ORDER BY ingest_seq DESC, page_id DESC, position DESC) = 1
