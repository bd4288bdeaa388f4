WITH games AS (
    SELECT *, game_date - max(game_date) OVER (
        PARTITION BY sport, season, team_id ORDER BY game_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS rest
    FROM {{sides}} WHERE completed AND team_id IS NOT NULL AND game_date IS NOT NULL
)
SELECT sport, season, is_home, if(rest > 7, 7, rest)::INT AS days_since, count(*) AS games,
       count(*) FILTER (won) AS wins,
       round_even(1000 * count(*) FILTER (won) / count(*), 0) / 1000 AS win_pct
FROM games GROUP BY ALL
