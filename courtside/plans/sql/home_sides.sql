SELECT * FROM {{team_games}} WHERE is_home
