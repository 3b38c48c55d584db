-- append_snapshot: Every valid price-list load, one row per (load_ts, code_fpi).
WITH valid_prices AS (
    SELECT * FROM price_rows
    WHERE NOT coalesce(role NOT IN ('G', 'D', 'M', 'A'), false)
      AND NOT coalesce(price_initial < 0, false)
      AND NOT coalesce(price_current < 0 OR price_current <> floor(price_current), false)
),
snapshots AS (
    SELECT load_ts, season_id, team_id, name, code_fpi, role, price_initial, price_current
    FROM valid_prices
    QUALIFY row_number() OVER (
        PARTITION BY load_ts, code_fpi
        ORDER BY team_id DESC NULLS LAST, name DESC NULLS LAST, price_current DESC NULLS LAST,
                 season_id DESC NULLS LAST, role DESC NULLS LAST, price_initial DESC NULLS LAST) = 1
)
SELECT * FROM snapshots
