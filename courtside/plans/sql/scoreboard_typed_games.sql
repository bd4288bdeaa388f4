WITH numbers AS (
    SELECT snapshot_id, event_pos, competition_pos, period, status,
           TRY_CAST(regexp_extract(COLUMNS('game_id|_team_id|_score'), '^[0-9]{1,18}$') AS BIGINT)
    FROM {{game_rows}}
)
SELECT * EXCLUDE (status), home_score - away_score AS margin,
       CASE WHEN status LIKE 'Final%' THEN 'final'
            WHEN status IN ('Postponed', 'Canceled') THEN 'called_off'
            WHEN period >= 1 THEN 'live' WHEN period = 0 THEN 'scheduled'
            ELSE 'unknown' END AS phase,
       CASE WHEN regexp_matches(status, '^[0-9]{1,2}:[0-9]{2} - ')
            THEN 60 * split_part(status, ':', 1)::INT + split_part(status, ':', 2)[:2]::INT
       END AS clock_seconds
FROM numbers
