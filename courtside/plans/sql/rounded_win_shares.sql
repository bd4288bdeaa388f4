SELECT sport, season, team_id, conference_id, conf_win_pct, win_pct FROM {{records}}
