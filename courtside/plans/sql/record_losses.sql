SELECT sport, season, team_id, conference_id, COLUMNS('losses$') FROM {{records}}
