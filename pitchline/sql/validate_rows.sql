-- validate_rows: Each match row with the rules it breaks, in rule-name order.
SELECT ingest_seq, row_pos, len(reasons) = 0 AS valid, reasons
FROM (
    SELECT ingest_seq, row_pos, list_filter([
        CASE WHEN NOT regexp_full_match(match_day_id, 'S[0-9]{2}M[0-9]{2}') THEN 'day_id_format' END,
        CASE WHEN duration_minutes NOT BETWEEN 0 AND 120 THEN 'duration_range' END,
        CASE WHEN home_goals < 0 OR home_penalty_goals < 0 OR away_goals < 0 OR away_penalty_goals < 0 THEN 'goals_negative' END,
        CASE WHEN ingest_seq IS NULL OR row_pos IS NULL OR match_day_id IS NULL OR match_code_serie_a_api IS NULL OR home_team_id IS NULL OR home_team_name IS NULL OR home_goals IS NULL OR home_penalty_goals IS NULL OR home_schema IS NULL OR home_coach_code_serie_a_api IS NULL OR home_coach_surname IS NULL OR away_team_id IS NULL OR away_team_name IS NULL OR away_goals IS NULL OR away_penalty_goals IS NULL OR away_schema IS NULL OR away_coach_code_serie_a_api IS NULL OR away_coach_surname IS NULL OR status IS NULL OR date IS NULL OR time IS NULL OR time_zone IS NULL THEN 'missing' END,
        CASE WHEN status NOT IN ('completed', 'ongoing', 'upcoming') THEN 'status_unknown' END,
        CASE WHEN length(home_team_id) <> 3 OR length(away_team_id) <> 3 THEN 'team_id_format' END,
        CASE WHEN NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'time_format' END,
        CASE WHEN time_zone <> 'UTC+2' THEN 'time_zone' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM match_rows
)
