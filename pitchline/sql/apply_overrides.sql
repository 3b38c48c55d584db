-- apply_overrides: Coach fields and minutes played of every readable match-day entry after manual fixes.
WITH match_pages AS (
    SELECT page_id, body
    FROM landed_pages
    WHERE feed = 'match_day'
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END, false)
),
entries AS (
    SELECT p.page_id, e.value AS entry, TRY_CAST(json_extract_string(e.value, '$.match_id') AS BIGINT) AS match_id
    FROM match_pages p, json_each(p.body, '$.data') e
),
fields(field) AS (
    VALUES ('home_coach_id'), ('home_coach_name'), ('home_coach_surname'), ('away_coach_id'),
           ('away_coach_name'), ('away_coach_surname'), ('minutes_played')
),
fixes AS (
    SELECT match_id, field, max(value) AS value FROM match_fixes GROUP BY match_id, field
)
SELECT e.page_id, e.match_id, f.field,
       coalesce(x.value, json_extract_string(e.entry, '$.' || f.field)) AS value
FROM entries e
CROSS JOIN fields f
LEFT JOIN fixes x ON x.match_id = e.match_id AND x.field = f.field
