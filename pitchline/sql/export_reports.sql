-- export_reports: One row per written report with its data rows: every roster row of the newest load, and the season report.
WITH roster AS (
    SELECT DISTINCT load_ts, code_fm
    FROM roster_rows
    WHERE coalesce(value > 0, false) AND team_id IS NOT NULL
),
newest AS (SELECT * FROM roster WHERE load_ts = (SELECT max(load_ts) FROM roster))
SELECT 'auction_sheet' AS report, 'auction_sheet.csv' AS file_name, (SELECT count(*) FROM newest) AS rows_written
UNION ALL
SELECT 'player_season_stats', 'player_season_stats.csv', (SELECT count(*) FROM (WITH valid_days AS (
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
match_days AS (
    SELECT s.season_id || 'M' || lpad(CAST(d.number AS VARCHAR), 2, '0') AS match_day_id,
           s.season_id,
           s.display_name || ' MD' || lpad(CAST(d.number AS VARCHAR), 2, '0') AS display_name,
           d.code_serie_a_api,
           d.number,
           d.status
    FROM days d
    JOIN seasons s ON d.season_code_serie_a_api = s.code_serie_a_api
),
valid_grades AS (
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
apps AS (
    SELECT m.*, d.number, d.season_id, g.data_source_id, g.grade,
           CAST(round(g.grade * 100) AS BIGINT) AS g100,
           CAST(round((g.grade + m.fanta_bonus_total) * 100) AS BIGINT) AS fg100
    FROM ft_player_match m
    JOIN match_days d ON m.match_day_id = d.match_day_id
    JOIN seasons s ON d.season_id = s.season_id
    JOIN ft_player_grade g
      ON m.match_day_id = g.match_day_id AND m.player_id = g.player_id AND m.team_id = g.team_id
    WHERE s.year_start = 2023 AND 'FPI' = g.data_source_id
)
SELECT player_id,
           count(*) AS appearances,
           CAST(sum(goals_scored) AS BIGINT) AS goals_scored,
           CAST(sum(assists) AS BIGINT) AS assists,
           CAST(sum(goals_conceded) AS BIGINT) AS goals_conceded,
           CAST(sum(penalties_scored) AS BIGINT) AS penalties_scored,
           CAST(sum(penalties_missed) AS BIGINT) AS penalties_missed,
           CAST(sum(yellow_card) AS BIGINT) AS yellow_cards,
           CAST(sum(red_card) AS BIGINT) AS red_cards,
           CAST(2 * sum(red_card) + sum(yellow_card) AS BIGINT) AS converted_cards,
           CASE WHEN count(*) > 0 THEN CAST(sign(sum(g100)) * ((2 * abs(sum(g100)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS grade,
           CASE WHEN count(*) > 0 THEN CAST(sign(sum(fg100)) * ((2 * abs(sum(fg100)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS fanta_grade,
           CASE WHEN count(*) FILTER (WHERE number BETWEEN 1 AND 19) > 0
                THEN count(*) FILTER (WHERE number BETWEEN 1 AND 19) END AS first_half_appearances,
           CASE WHEN count(*) FILTER (WHERE number BETWEEN 1 AND 19) > 0 THEN CAST(sign(sum(fg100) FILTER (WHERE number BETWEEN 1 AND 19)) * ((2 * abs(sum(fg100) FILTER (WHERE number BETWEEN 1 AND 19)) + count(*) FILTER (WHERE number BETWEEN 1 AND 19)) // (2 * count(*) FILTER (WHERE number BETWEEN 1 AND 19))) AS DOUBLE) / 100 END AS first_half_fanta_grade,
           CASE WHEN count(*) FILTER (WHERE number BETWEEN 20 AND 38) > 0
                THEN count(*) FILTER (WHERE number BETWEEN 20 AND 38) END AS second_half_appearances,
           CASE WHEN count(*) FILTER (WHERE number BETWEEN 20 AND 38) > 0 THEN CAST(sign(sum(fg100) FILTER (WHERE number BETWEEN 20 AND 38)) * ((2 * abs(sum(fg100) FILTER (WHERE number BETWEEN 20 AND 38)) + count(*) FILTER (WHERE number BETWEEN 20 AND 38)) // (2 * count(*) FILTER (WHERE number BETWEEN 20 AND 38))) AS DOUBLE) / 100 END AS second_half_fanta_grade
    FROM apps
    GROUP BY player_id))
