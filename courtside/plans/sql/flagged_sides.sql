SELECT *, conference_id = opponent_conference_id AS is_conf_game FROM {{team_games}}
