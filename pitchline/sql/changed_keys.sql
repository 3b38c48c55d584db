-- changed_keys: Matches loaded in several batches and whether the score moved from first to last load.
WITH valid_matches AS (
    SELECT * FROM match_rows
    WHERE NOT coalesce(NOT regexp_full_match(match_day_id, 'S[0-9]{2}M[0-9]{2}'), false)
      AND NOT coalesce(duration_minutes NOT BETWEEN 0 AND 120, false)
      AND NOT coalesce(home_goals < 0 OR home_penalty_goals < 0 OR away_goals < 0 OR away_penalty_goals < 0, false)
      AND NOT coalesce(ingest_seq IS NULL OR row_pos IS NULL OR match_day_id IS NULL OR match_code_serie_a_api IS NULL OR home_team_id IS NULL OR home_team_name IS NULL OR home_goals IS NULL OR home_penalty_goals IS NULL OR home_schema IS NULL OR home_coach_code_serie_a_api IS NULL OR home_coach_surname IS NULL OR away_team_id IS NULL OR away_team_name IS NULL OR away_goals IS NULL OR away_penalty_goals IS NULL OR away_schema IS NULL OR away_coach_code_serie_a_api IS NULL OR away_coach_surname IS NULL OR status IS NULL OR date IS NULL OR time IS NULL OR time_zone IS NULL, false)
      AND NOT coalesce(status NOT IN ('completed', 'ongoing', 'upcoming'), false)
      AND NOT coalesce(length(home_team_id) <> 3 OR length(away_team_id) <> 3, false)
      AND NOT coalesce(NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
      AND NOT coalesce(time_zone <> 'UTC+2', false)
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY match_day_id, home_team_id ORDER BY ingest_seq, row_pos) AS first_rank,
           row_number() OVER (PARTITION BY match_day_id, home_team_id ORDER BY ingest_seq DESC, row_pos DESC) AS last_rank
    FROM valid_matches
)
SELECT match_day_id, home_team_id,
       count(DISTINCT ingest_seq) AS loads,
       min(ingest_seq) AS first_seq,
       max(ingest_seq) AS last_seq,
       (max(home_goals) FILTER (WHERE first_rank = 1) IS DISTINCT FROM max(home_goals) FILTER (WHERE last_rank = 1))
       OR (max(away_goals) FILTER (WHERE first_rank = 1) IS DISTINCT FROM max(away_goals) FILTER (WHERE last_rank = 1))
           AS score_changed,
       max(status) FILTER (WHERE last_rank = 1) AS final_status
FROM ranked
GROUP BY match_day_id, home_team_id
HAVING count(DISTINCT ingest_seq) >= 2
