SELECT sport, season, game_id, team_id, opponent_id, is_home, flag AS won, conference_id,
       opponent_conference_id, is_conf_game
FROM {{sides}} WHERE completed
