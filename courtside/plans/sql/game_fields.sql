SELECT game_id, home_team_id, away_team_id, home_score, away_score, period, status
FROM {{game_rows}}
