WITH results AS (
    SELECT sport, game_id, TRY_CAST(home_score AS INT) - TRY_CAST(away_score AS INT) AS margin
    FROM {{latest_rows}}
    WHERE status LIKE 'Final%'
      AND regexp_full_match(home_score, '[0-9]{1,9}')
      AND regexp_full_match(away_score, '[0-9]{1,9}')
), counted AS (
    SELECT s.*, if(completed, won, (margin > 0) = is_home) AS prevailed
    FROM {{sides}} AS s
    LEFT JOIN results AS r ON r.sport = s.sport AND r.game_id = s.game_id::VARCHAR
    WHERE season = 2026
    QUALIFY completed
        OR margin <> 0 AND NOT bool_or(completed) OVER (PARTITION BY s.sport, s.game_id)
)
SELECT sport, team_id, conference_id,
       count(*) FILTER (prevailed) AS wins, count(*) FILTER (NOT prevailed) AS losses,
       count(*) FILTER (prevailed AND is_conf_game) AS conf_wins,
       count(*) FILTER (NOT prevailed AND is_conf_game) AS conf_losses,
       count(*) FILTER (NOT completed) AS scoreboard_games
FROM counted GROUP BY ALL
