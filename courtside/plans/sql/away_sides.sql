SELECT * FROM {{team_games}} WHERE NOT is_home
