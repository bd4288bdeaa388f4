SELECT * FROM {{team_games}}
