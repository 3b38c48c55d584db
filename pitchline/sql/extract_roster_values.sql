-- extract_roster_values: Player values of every roster page that is valid JSON with known roles.
WITH roster_pages AS (
    SELECT page_id, load_ts, season_id, body
    FROM landed_pages
    WHERE feed = 'roster'
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.players') = 'ARRAY' END, false)
),
entries AS (
    SELECT p.page_id, p.load_ts, p.season_id, CAST(e.key AS INTEGER) + 1 AS position, e.value AS entry
    FROM roster_pages p, json_each(p.body, '$.players') e
),
typed AS (
    SELECT page_id, position, load_ts, season_id,
           upper(substr(json_extract_string(entry, '$.team'), 1, 3)) AS team_id,
           TRY_CAST(json_extract_string(entry, '$.id') AS BIGINT) AS code_fm,
           json_extract_string(entry, '$.name') AS name,
           CASE lower(json_extract_string(entry, '$.role'))
               WHEN 'p' THEN 'G' WHEN 'd' THEN 'D' WHEN 'c' THEN 'M' WHEN 'a' THEN 'A' END AS role,
           TRY_CAST(json_extract_string(entry, '$.value') AS INTEGER) AS value
    FROM entries
)
SELECT * FROM typed
WHERE page_id NOT IN (SELECT page_id FROM typed WHERE role IS NULL)
