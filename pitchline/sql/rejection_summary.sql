-- rejection_summary: Grade rows breaking each validation rule; rules nobody breaks are left out.
SELECT rule, rows FROM (
SELECT 'code_missing' AS rule, count(*) FILTER (WHERE coalesce(code_fpi IS NULL, false)) AS rows FROM grade_rows
UNION ALL
SELECT 'counter_negative' AS rule, count(*) FILTER (WHERE coalesce(goals_scored < 0 OR goals_conceded < 0 OR own_goals < 0 OR penalties_scored < 0 OR penalties_missed < 0 OR penalties_saved < 0 OR assists < 0, false)) AS rows FROM grade_rows
UNION ALL
SELECT 'day_id_format' AS rule, count(*) FILTER (WHERE coalesce(NOT regexp_full_match(match_day_id, 'S[0-9]{2}M[0-9]{2}'), false)) AS rows FROM grade_rows
UNION ALL
SELECT 'flag_value' AS rule, count(*) FILTER (WHERE coalesce(yellow_card NOT IN (0, 1) OR red_card NOT IN (0, 1) OR subbed_in NOT IN (0, 1) OR subbed_out NOT IN (0, 1), false)) AS rows FROM grade_rows
UNION ALL
SELECT 'grade_range' AS rule, count(*) FILTER (WHERE coalesce(fantacalcio_punto_it_grade NOT BETWEEN 0 AND 10 OR italia_grade NOT BETWEEN 0 AND 10 OR statistical_grade NOT BETWEEN 0 AND 10, false)) AS rows FROM grade_rows
UNION ALL
SELECT 'missing' AS rule, count(*) FILTER (WHERE coalesce(ingest_seq IS NULL OR row_pos IS NULL OR match_day_id IS NULL OR team_name IS NULL OR name IS NULL OR role IS NULL OR fantacalcio_punto_it_grade IS NULL OR fantacalcio_punto_it_fanta_grade IS NULL OR italia_grade IS NULL OR italia_fanta_grade IS NULL OR statistical_grade IS NULL OR statistical_fanta_grade IS NULL OR goals_scored IS NULL OR goals_conceded IS NULL OR own_goals IS NULL OR penalties_scored IS NULL OR penalties_missed IS NULL OR penalties_saved IS NULL OR assists IS NULL OR yellow_card IS NULL OR red_card IS NULL OR subbed_in IS NULL OR subbed_out IS NULL, false)) AS rows FROM grade_rows
UNION ALL
SELECT 'role_unknown' AS rule, count(*) FILTER (WHERE coalesce(role NOT IN ('G', 'D', 'M', 'A'), false)) AS rows FROM grade_rows
) WHERE rows > 0
