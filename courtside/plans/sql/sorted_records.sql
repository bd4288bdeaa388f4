SELECT * FROM {{records}}
ORDER BY sport, season, conf_win_pct DESC, win_pct DESC, team_id NULLS FIRST,
         conference_id NULLS FIRST
