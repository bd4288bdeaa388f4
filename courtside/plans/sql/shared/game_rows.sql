WITH sided AS (
    SELECT *,
           [c FOR c IN competitors IF json_extract_string(c, '$.homeAway') = 'home'][-1] AS home,
           [c FOR c IN competitors IF json_extract_string(c, '$.homeAway') = 'away'][-1] AS away
    FROM {{competitions}}
)
SELECT snapshot_id, sport, group_id, fetched_at, event_pos, competition_pos, game_id,
       json_extract_string(home, '$.team.id') AS home_team_id,
       json_extract_string(away, '$.team.id') AS away_team_id,
       json_extract_string(home, '$.score') AS home_score,
       json_extract_string(away, '$.score') AS away_score,
       json_extract_string(competition, '$.status.period')::BIGINT AS period,
       CASE WHEN json_exists(competition, '$.status.type.shortDetail')
            THEN json_extract_string(competition, '$.status.type.shortDetail')
            WHEN json_exists(competition, '$.status.type.description')
            THEN json_extract_string(competition, '$.status.type.description')
            ELSE '' END AS status
FROM sided
