SELECT sport, season, game_id, home_id, away_id, home_winner, away_winner, home_conference_id,
       away_conference_id
FROM schedules WHERE status_type_completed
