SELECT sport, season, team_id, release_id,
       count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       count(*) FILTER (won AND is_conf_game) AS conf_wins,
       count(*) FILTER (NOT won AND is_conf_game) AS conf_losses,
       round_even(1000 * wins / count(*), 0) / 1000 AS win_pct,
       round_even(1000 * conf_wins / greatest(conf_wins + conf_losses, 1), 0) / 1000 AS conf_win_pct
FROM {{released_sides}} WHERE completed AND conference_id = 10
GROUP BY sport, season, team_id, release_id
