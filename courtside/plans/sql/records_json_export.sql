WITH elements AS (
    SELECT *, to_json(struct_pack(
        team_id, conference_id, wins, home_wins, road_wins, conf_wins, home_games, road_games,
        conf_games, total_games, losses, home_losses, road_losses, conf_losses, overall_display,
        home_display, road_display, conf_display, win_pct, conf_win_pct))::VARCHAR AS element
    FROM {{records}}
)
SELECT sport, season, conference_id, count(*) AS team_count,
       '[' || string_agg(element, ',' ORDER BY conf_win_pct DESC, win_pct DESC, team_id NULLS FIRST)
           || ']' AS payload
FROM elements GROUP BY ALL
