SELECT sport, game_id, timezone('UTC', min(fetched_at) OVER game) AS first_final_at,
       home_score, away_score, status,
       count(DISTINCT [home_score, away_score]) OVER game > 1 AS revised
FROM {{game_rows}} WHERE game_id IS NOT NULL AND status LIKE 'Final%'
WINDOW game AS (PARTITION BY sport, game_id)
QUALIFY row_number() OVER (game ORDER BY snapshot_id DESC, event_pos DESC, competition_pos DESC) = 1
