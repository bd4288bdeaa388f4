WITH results AS (
    SELECT DISTINCT sport, season, game_id, game_date, team_id, won,
           if(won, team_id, opponent_id) AS winner_id, if(won, opponent_id, team_id) AS loser_id
    FROM {{sides}} WHERE decided AND game_id IS NOT NULL AND game_date IS NOT NULL
), balances AS (
    SELECT *, coalesce(sum(if(won, 1, -1)) OVER (
        PARTITION BY sport, season, team_id ORDER BY game_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0)::BIGINT AS balance
    FROM results
), paired AS (
    SELECT sport, season, game_id, game_date, winner_id, loser_id,
           max(balance) FILTER (won) AS winner_balance,
           max(balance) FILTER (NOT won) AS loser_balance
    FROM balances GROUP BY ALL
)
SELECT *, loser_balance - winner_balance AS gap,
       rank() OVER (PARTITION BY sport, season ORDER BY gap DESC)::INT AS upset_rank
FROM paired WHERE gap > 0 QUALIFY upset_rank <= 25
