-- table_freshness: Per warehouse table: last refresh, whether on 2024-12-15, whether since 2024-12-10.
WITH names(table_name) AS (
    VALUES
    ('st_match_day'),
    ('dm_season'),
    ('dm_match_day'),
    ('st_match'),
    ('dm_team'),
    ('dm_coach'),
    ('ft_match'),
    ('st_fpi_player'),
    ('st_fpi_player_match'),
    ('dm_player'),
    ('dm_data_source'),
    ('st_fm_player'),
    ('ft_player_role'),
    ('ft_player_grade'),
    ('ft_player_match'),
    ('st_player_cross_source_mapping')
),
last AS (SELECT table_name, max(datetime_updated) AS last_updated FROM refresh_log GROUP BY table_name)
SELECT n.table_name, l.last_updated,
       coalesce(CAST(l.last_updated AS DATE) = DATE '2024-12-15', false) AS updated_today,
       coalesce(l.last_updated >= TIMESTAMP '2024-12-10 00:00:00', false) AS updated_since
FROM names n LEFT JOIN last l ON n.table_name = l.table_name
