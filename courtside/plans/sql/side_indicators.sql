SELECT sport, season, team_id, conference_id, game_id, won::TINYINT AS wins,
       (won AND is_home)::TINYINT AS home_wins, (won AND NOT is_home)::TINYINT AS road_wins,
       (won AND is_conf_game IS TRUE)::TINYINT AS conf_wins, is_home::TINYINT AS home_games,
       (NOT is_home)::TINYINT AS road_games, (is_conf_game IS TRUE)::TINYINT AS conf_games
FROM {{sides}} WHERE completed
