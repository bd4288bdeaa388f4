SELECT f.sport, f.game_id, f.home_score, f.away_score, count(s.game_id) AS schedule_rows,
       CASE WHEN count(s.game_id) = 0 THEN 'not_in_schedule'
            WHEN count(*) FILTER (status_type_completed) = 0 THEN 'not_completed'
            WHEN bool_and((home_id::VARCHAR = home_team_id AND away_id::VARCHAR = away_team_id
                           AND s.home_score::VARCHAR = f.home_score
                           AND s.away_score::VARCHAR = f.away_score) IS TRUE)
                 FILTER (status_type_completed) THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM {{latest_rows}} AS f
LEFT JOIN schedules AS s ON s.sport = f.sport AND s.game_id::VARCHAR = f.game_id
WHERE status LIKE 'Final%' GROUP BY ALL
