WITH fixtures AS (
    SELECT DISTINCT sport, season, game_id, game_date, home_id, away_id, is_home, team_id
    FROM {{sides}}
    WHERE game_id IS NOT NULL AND game_date IS NOT NULL
      AND home_id IS NOT NULL AND away_id IS NOT NULL
)
SELECT f.sport, f.season, f.game_id, f.game_date, f.home_id, f.away_id,
       count(*) FILTER (f.is_home AND won) AS home_team_wins,
       count(*) FILTER (f.is_home AND NOT won) AS home_team_losses,
       count(*) FILTER (NOT f.is_home AND won) AS away_team_wins,
       count(*) FILTER (NOT f.is_home AND NOT won) AS away_team_losses
FROM fixtures AS f
LEFT JOIN (SELECT * FROM {{sides}} WHERE completed) AS g
    ON g.sport = f.sport AND g.season = f.season AND g.team_id = f.team_id
   AND g.game_date < f.game_date
GROUP BY ALL
