SELECT sport, game_id, snapshot_id, period, home_score, away_score,
       h.team_name AS home_name, a.team_name AS away_name
FROM {{numeric_rows}}
LEFT JOIN teams AS h ON h.team_id::VARCHAR = home_team_id
LEFT JOIN teams AS a ON a.team_id::VARCHAR = away_team_id
WHERE abs(home_score - away_score) <= 3 AND period >= if(sport = 'wbb', 4, 2)
  AND status <> '' AND status NOT LIKE 'Final%'
QUALIFY row_number() OVER (
    PARTITION BY sport, game_id ORDER BY snapshot_id, event_pos, competition_pos) = 1
