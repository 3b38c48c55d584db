-- ft_player_grade: Each appearance's three grade series, one row per provider.
WITH valid_grades AS (
    SELECT * FROM grade_rows
    WHERE NOT coalesce(code_fpi IS NULL, false)
      AND NOT coalesce(goals_scored < 0 OR goals_conceded < 0 OR own_goals < 0 OR penalties_scored < 0 OR penalties_missed < 0 OR penalties_saved < 0 OR assists < 0, false)
      AND NOT coalesce(NOT regexp_full_match(match_day_id, 'S[0-9]{2}M[0-9]{2}'), false)
      AND NOT coalesce(yellow_card NOT IN (0, 1) OR red_card NOT IN (0, 1) OR subbed_in NOT IN (0, 1) OR subbed_out NOT IN (0, 1), false)
      AND NOT coalesce(fantacalcio_punto_it_grade NOT BETWEEN 0 AND 10 OR italia_grade NOT BETWEEN 0 AND 10 OR statistical_grade NOT BETWEEN 0 AND 10, false)
      AND NOT coalesce(ingest_seq IS NULL OR row_pos IS NULL OR match_day_id IS NULL OR team_name IS NULL OR name IS NULL OR role IS NULL OR fantacalcio_punto_it_grade IS NULL OR fantacalcio_punto_it_fanta_grade IS NULL OR italia_grade IS NULL OR italia_fanta_grade IS NULL OR statistical_grade IS NULL OR statistical_fanta_grade IS NULL OR goals_scored IS NULL OR goals_conceded IS NULL OR own_goals IS NULL OR penalties_scored IS NULL OR penalties_missed IS NULL OR penalties_saved IS NULL OR assists IS NULL OR yellow_card IS NULL OR red_card IS NULL OR subbed_in IS NULL OR subbed_out IS NULL, false)
      AND NOT coalesce(role NOT IN ('G', 'D', 'M', 'A'), false)
),
grades AS (
    SELECT match_day_id, team_name, code_fpi, name, role, fantacalcio_punto_it_grade, fantacalcio_punto_it_fanta_grade, italia_grade, italia_fanta_grade, statistical_grade, statistical_fanta_grade, goals_scored, goals_conceded, own_goals, penalties_scored, penalties_missed, penalties_saved, assists, yellow_card, red_card, subbed_in, subbed_out, ingest_seq
    FROM valid_grades
    QUALIFY row_number() OVER (
        PARTITION BY match_day_id, team_name, code_fpi
        ORDER BY ingest_seq DESC, row_pos DESC, name DESC NULLS LAST, role DESC NULLS LAST, fantacalcio_punto_it_grade DESC NULLS LAST, fantacalcio_punto_it_fanta_grade DESC NULLS LAST, italia_grade DESC NULLS LAST, italia_fanta_grade DESC NULLS LAST, statistical_grade DESC NULLS LAST, statistical_fanta_grade DESC NULLS LAST, goals_scored DESC NULLS LAST, goals_conceded DESC NULLS LAST, own_goals DESC NULLS LAST, penalties_scored DESC NULLS LAST, penalties_missed DESC NULLS LAST, penalties_saved DESC NULLS LAST, assists DESC NULLS LAST, yellow_card DESC NULLS LAST, red_card DESC NULLS LAST, subbed_in DESC NULLS LAST, subbed_out DESC NULLS LAST) = 1
),
appearances AS (
    SELECT *, code_fpi AS player_id, translate(substr(team_name, 1, 3), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS team_id
    FROM grades
    QUALIFY row_number() OVER (
        PARTITION BY match_day_id, code_fpi, translate(substr(team_name, 1, 3), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ORDER BY team_name DESC) = 1
),
ft_player_grade AS (
    SELECT match_day_id, player_id, team_id, 'FPI' AS data_source_id, fantacalcio_punto_it_grade AS grade FROM appearances
    UNION ALL
    SELECT match_day_id, player_id, team_id, 'ITA', italia_grade FROM appearances
    UNION ALL
    SELECT match_day_id, player_id, team_id, 'ST', statistical_grade FROM appearances
)
SELECT * FROM ft_player_grade
