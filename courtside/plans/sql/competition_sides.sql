SELECT snapshot_id, event_pos, competition_pos, home_team_id, away_team_id, home_score, away_score
FROM {{game_rows}}
