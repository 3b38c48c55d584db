-- team_moves: Players who left a team for another between consecutive price lists of a season.
WITH lists AS (
    SELECT season_id, code_fpi, load_ts, max(name) AS name, list(DISTINCT team_id) AS teams
    FROM price_rows
    WHERE NOT coalesce(role NOT IN ('G', 'D', 'M', 'A'), false)
      AND NOT coalesce(price_initial < 0, false)
      AND NOT coalesce(price_current < 0 OR price_current <> floor(price_current), false)
    GROUP BY ALL
),
ordered AS (
    SELECT *, lag(teams) OVER w AS before, lag(load_ts) OVER w AS last_seen_before
    FROM lists
    WINDOW w AS (PARTITION BY season_id, code_fpi ORDER BY load_ts)
),
moves AS (
    SELECT season_id, code_fpi, name,
           list_min(list_filter(before, lambda t: NOT list_contains(teams, t))) AS from_team_id,
           list_min(list_filter(teams, lambda t: NOT list_contains(before, t))) AS to_team_id,
           last_seen_before, load_ts AS first_seen_after
    FROM ordered
)
SELECT * FROM moves WHERE from_team_id IS NOT NULL AND to_team_id IS NOT NULL
