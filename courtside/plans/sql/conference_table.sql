SELECT * FROM {{records}} WHERE conference_id = 10
ORDER BY sport, season, conf_win_pct DESC, win_pct DESC, team_id NULLS FIRST
