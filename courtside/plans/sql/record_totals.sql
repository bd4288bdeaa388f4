SELECT sport, season, team_id, conference_id, COLUMNS('(wins|games)$') FROM {{records}}
