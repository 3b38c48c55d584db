-- best_eleven: Per match day, the highest FPI fanta-grade eleven in a valid formation.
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
weights AS (
    SELECT
        max(CASE WHEN key = 'bonus_goal' THEN value END) AS bonus_goal,
        max(CASE WHEN key = 'bonus_assist' THEN value END) AS bonus_assist,
        max(CASE WHEN key = 'bonus_own_goal' THEN value END) AS bonus_own_goal,
        max(CASE WHEN key = 'bonus_penalty_save' THEN value END) AS bonus_penalty_save,
        max(CASE WHEN key = 'bonus_penalty_miss' THEN value END) AS bonus_penalty_miss,
        max(CASE WHEN key = 'bonus_yellow_card' THEN value END) AS bonus_yellow_card,
        max(CASE WHEN key = 'bonus_red_card' THEN value END) AS bonus_red_card,
        max(CASE WHEN key = 'bonus_clean_sheet' THEN value END) AS bonus_clean_sheet,
        max(CASE WHEN key = 'bonus_goal_conceded' THEN value END) AS bonus_goal_conceded
    FROM bonus_weights
),
ft_player_match AS (
    SELECT match_day_id, player_id, team_id, goals_scored, goals_conceded, own_goals, penalties_scored, penalties_missed, penalties_saved, assists, yellow_card, red_card, subbed_in, subbed_out,
           CAST((bonus_goal * goals_scored
            + bonus_assist * assists
            + bonus_own_goal * own_goals
            + bonus_penalty_save * penalties_saved
            + bonus_penalty_miss * penalties_missed
            + bonus_yellow_card * yellow_card
            + bonus_red_card * red_card
            + bonus_clean_sheet * CASE WHEN role = 'G' AND goals_conceded = 0 THEN 1 ELSE 0 END
            + bonus_goal_conceded * CASE WHEN role = 'G' THEN goals_conceded ELSE 0 END) AS DOUBLE) AS fanta_bonus_total
    FROM appearances CROSS JOIN weights
),
ft_player_grade AS (
    SELECT match_day_id, player_id, team_id, 'FPI' AS data_source_id, fantacalcio_punto_it_grade AS grade FROM appearances
    UNION ALL
    SELECT match_day_id, player_id, team_id, 'ITA', italia_grade FROM appearances
    UNION ALL
    SELECT match_day_id, player_id, team_id, 'ST', statistical_grade FROM appearances
),
cand AS (
    SELECT m.match_day_id, m.player_id, m.team_id, a.role,
           CAST(round((g.grade + m.fanta_bonus_total) * 100) AS BIGINT) AS fg
    FROM ft_player_match m
    JOIN ft_player_grade g
      ON m.match_day_id = g.match_day_id AND m.player_id = g.player_id AND m.team_id = g.team_id
     AND g.data_source_id = 'FPI'
    JOIN appearances a
      ON m.match_day_id = a.match_day_id AND m.player_id = a.player_id AND m.team_id = a.team_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_day_id, role ORDER BY fg DESC, player_id, team_id) AS rank
    FROM cand
),
top AS (
    SELECT *, sum(fg) OVER (PARTITION BY match_day_id, role ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cum
    FROM ranked WHERE rank <= 5
),
sums AS (
    SELECT match_day_id,
           max(cum) FILTER (WHERE role = 'G' AND rank = 1) AS g1,
           max(cum) FILTER (WHERE role = 'D' AND rank = 3) AS d3,
           max(cum) FILTER (WHERE role = 'D' AND rank = 4) AS d4,
           max(cum) FILTER (WHERE role = 'D' AND rank = 5) AS d5,
           max(cum) FILTER (WHERE role = 'M' AND rank = 3) AS m3,
           max(cum) FILTER (WHERE role = 'M' AND rank = 4) AS m4,
           max(cum) FILTER (WHERE role = 'M' AND rank = 5) AS m5,
           max(cum) FILTER (WHERE role = 'A' AND rank = 1) AS a1,
           max(cum) FILTER (WHERE role = 'A' AND rank = 2) AS a2,
           max(cum) FILTER (WHERE role = 'A' AND rank = 3) AS a3
    FROM top GROUP BY match_day_id
),
options AS (
    SELECT match_day_id, 0 AS pref, '3-4-3' AS formation, 3 AS d, 4 AS m, 3 AS a,
           g1 + d3 + m4 + a3 AS total FROM sums
    UNION ALL
    SELECT match_day_id, 1 AS pref, '3-5-2' AS formation, 3 AS d, 5 AS m, 2 AS a,
           g1 + d3 + m5 + a2 AS total FROM sums
    UNION ALL
    SELECT match_day_id, 2 AS pref, '4-3-3' AS formation, 4 AS d, 3 AS m, 3 AS a,
           g1 + d4 + m3 + a3 AS total FROM sums
    UNION ALL
    SELECT match_day_id, 3 AS pref, '4-4-2' AS formation, 4 AS d, 4 AS m, 2 AS a,
           g1 + d4 + m4 + a2 AS total FROM sums
    UNION ALL
    SELECT match_day_id, 4 AS pref, '4-5-1' AS formation, 4 AS d, 5 AS m, 1 AS a,
           g1 + d4 + m5 + a1 AS total FROM sums
    UNION ALL
    SELECT match_day_id, 5 AS pref, '5-3-2' AS formation, 5 AS d, 3 AS m, 2 AS a,
           g1 + d5 + m3 + a2 AS total FROM sums
    UNION ALL
    SELECT match_day_id, 6 AS pref, '5-4-1' AS formation, 5 AS d, 4 AS m, 1 AS a,
           g1 + d5 + m4 + a1 AS total FROM sums
),
chosen AS (
    SELECT * FROM options WHERE total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_day_id ORDER BY total DESC, pref) = 1
)
SELECT t.match_day_id, c.formation, CASE WHEN 1 > 0 THEN CAST(sign(c.total) * ((2 * abs(c.total) + 1) // (2 * 1)) AS DOUBLE) / 100 END AS total_fanta_grade, t.role,
       CAST(t.rank AS INTEGER) AS rank, t.player_id, t.team_id, CASE WHEN 1 > 0 THEN CAST(sign(t.fg) * ((2 * abs(t.fg) + 1) // (2 * 1)) AS DOUBLE) / 100 END AS fanta_grade
FROM top t JOIN chosen c ON t.match_day_id = c.match_day_id
WHERE t.rank <= CASE t.role WHEN 'G' THEN 1 WHEN 'D' THEN c.d WHEN 'M' THEN c.m WHEN 'A' THEN c.a END
