WITH reports AS (
    SELECT sport, season, game_id, status_type_completed, timezone('UTC', game_time) AS game_time,
           home_score, away_score, home_winner, away_winner, home_id, away_id, count(*) AS repeats
    FROM schedules WHERE game_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (repeats),
       (sum(repeats) OVER game)::BIGINT AS copies, count(*) OVER game > 1 AS conflicting
FROM reports
WINDOW game AS (PARTITION BY sport, season, game_id)
QUALIFY row_number() OVER (
    game ORDER BY status_type_completed DESC, game_time DESC, home_score DESC, away_score DESC,
                  home_winner DESC, away_winner DESC, home_id DESC, away_id DESC) = 1
