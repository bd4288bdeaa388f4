WITH records AS (
    SELECT sport, team_id::VARCHAR AS team_id, wins || '-' || losses AS record
    FROM {{season_records}} WHERE season = 2026
)
SELECT g.sport, group_id, event_pos, competition_pos, game_id,
       ht.team_name AS home_name, aw.team_name AS away_name,
       hr.record AS home_record, ar.record AS away_record, home_score, away_score, status
FROM {{board_rows}} AS g
LEFT JOIN teams AS ht ON ht.team_id::VARCHAR = home_team_id
LEFT JOIN teams AS aw ON aw.team_id::VARCHAR = away_team_id
LEFT JOIN records AS hr ON hr.sport = g.sport AND hr.team_id = home_team_id
LEFT JOIN records AS ar ON ar.sport = g.sport AND ar.team_id = away_team_id
