-- audit_keys: Duplicate batch keys and orphan references in the extracted tables.
WITH day_ids AS (
    SELECT DISTINCT 'S' || lpad(CAST(season_year_start % 100 AS VARCHAR), 2, '0') || 'M'
                        || lpad(CAST(number AS VARCHAR), 2, '0') AS match_day_id
    FROM calendar_rows
)
SELECT 'duplicate_match_key' AS check_name,
       match_day_id || '|' || home_team_id || '|' || CAST(ingest_seq AS VARCHAR) AS key_text,
       count(*) AS rows
FROM match_rows
GROUP BY match_day_id, home_team_id, ingest_seq
HAVING count(*) > 1
UNION ALL
SELECT 'orphan_grade_day', match_day_id, count(*)
FROM grade_rows
WHERE match_day_id NOT IN (SELECT match_day_id FROM day_ids)
GROUP BY match_day_id
UNION ALL
SELECT 'orphan_away_team', away_team_id, count(*)
FROM match_rows
WHERE away_team_id NOT IN (SELECT home_team_id FROM match_rows)
GROUP BY away_team_id
