WITH so_far AS (
    SELECT sport, season, team_id, count(*) FILTER (completed AND won) AS wins,
           count(*) FILTER (completed AND NOT won) AS losses, (wins + 1) / (losses + 1) AS odds
    FROM {{sides}} WHERE team_id IS NOT NULL AND (completed OR upcoming AND team_id <> opponent_id)
    GROUP BY sport, season, team_id
), remaining AS (
    SELECT s.sport, s.season, s.team_id, o.odds AS other_odds
    FROM {{sides}} AS s
    JOIN so_far AS o ON o.sport = s.sport AND o.season = s.season AND o.team_id = s.opponent_id
    WHERE upcoming AND s.team_id <> s.opponent_id
)
SELECT sport, season, team_id, wins, losses, count(other_odds) AS games_left,
       wins + coalesce(sum(odds / (odds + other_odds)), 0) AS projected_wins,
       losses + coalesce(sum(other_odds / (odds + other_odds)), 0) AS projected_losses
FROM so_far LEFT JOIN remaining USING (sport, season, team_id)
GROUP BY sport, season, team_id, wins, losses
