SELECT sport, season, team_id, count(*) AS games, count(*) FILTER (won) AS wins,
       sum(scored)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against,
       median(scored - allowed) AS median_margin,
       count(*) FILTER (abs(scored - allowed) <= 5) AS close_games,
       count(*) FILTER (abs(scored - allowed) <= 5 AND won) AS close_wins,
       games / (1 + pow(points_against / points_for, 11.5)) AS expected_wins
FROM {{sides}} WHERE has_scores AND team_id IS NOT NULL GROUP BY sport, season, team_id
