SELECT sport, season, game_id, team_id, opponent_id, is_home, flag AS won, conference_id,
       opponent_conference_id
FROM {{sides}} WHERE completed
