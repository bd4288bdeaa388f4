SELECT sport, team_id AS team_a, opponent_id AS team_b, count(*) AS games,
       count(*) FILTER (won) AS a_wins, count(*) FILTER (NOT won) AS b_wins,
       count(DISTINCT season) AS seasons, min(game_date) AS first_date, max(game_date) AS last_date,
       first(if(won, team_id, opponent_id) ORDER BY season DESC, game_date DESC, game_id DESC, won)
           AS last_winner_id
FROM {{sides}} WHERE decided AND team_id < opponent_id GROUP BY ALL
