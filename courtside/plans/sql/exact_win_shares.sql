SELECT sport, season, team_id, conference_id, wins / total_games AS win_share,
       conf_wins / greatest(conf_games, 1) AS conf_win_share
FROM {{records}}
