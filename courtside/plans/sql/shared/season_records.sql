SELECT sport, season, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
FROM {{sides}} WHERE completed AND team_id IS NOT NULL GROUP BY ALL
