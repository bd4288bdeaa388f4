WITH totals AS (
    SELECT sport, season, team_id, conference_id,
           count(*) FILTER (won) AS wins,
           count(*) FILTER (won AND is_home) AS home_wins,
           count(*) FILTER (won AND NOT is_home) AS road_wins,
           count(*) FILTER (won AND is_conf_game) AS conf_wins,
           count(*) FILTER (is_home) AS home_games,
           count(*) FILTER (NOT is_home) AS road_games,
           count(*) FILTER (is_conf_game) AS conf_games,
           count(*) AS total_games
    FROM {{sides}} WHERE completed GROUP BY ALL
)
SELECT *,
       total_games - wins AS losses,
       home_games - home_wins AS home_losses,
       road_games - road_wins AS road_losses,
       conf_games - conf_wins AS conf_losses,
       wins || '-' || losses AS overall_display,
       home_wins || '-' || home_losses AS home_display,
       road_wins || '-' || road_losses AS road_display,
       conf_wins || '-' || conf_losses AS conf_display,
       round_even(1000 * wins / total_games, 0) / 1000 AS win_pct,
       round_even(1000 * conf_wins / greatest(conf_games, 1), 0) / 1000 AS conf_win_pct
FROM totals
