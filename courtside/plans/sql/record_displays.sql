SELECT sport, season, team_id, conference_id, COLUMNS('_display$') FROM {{records}}
