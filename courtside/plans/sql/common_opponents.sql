WITH matchups AS (
    SELECT DISTINCT sport, season, home_id, away_id
    FROM {{sides}} WHERE upcoming AND home_id <> away_id
), met AS (
    SELECT sport, season, team_id, opponent_id,
           count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
    FROM {{sides}} WHERE decided GROUP BY ALL
), shared AS (
    SELECT sport, season, h.team_id AS home_id, a.team_id AS away_id,
           h.wins AS h_wins, h.losses AS h_losses, a.wins AS a_wins, a.losses AS a_losses
    FROM met AS h JOIN met AS a USING (sport, season, opponent_id)
)
SELECT sport, season, home_id, away_id, count(h_wins) AS common_opponents,
       coalesce(sum(h_wins), 0)::BIGINT AS home_team_wins,
       coalesce(sum(h_losses), 0)::BIGINT AS home_team_losses,
       coalesce(sum(a_wins), 0)::BIGINT AS away_team_wins,
       coalesce(sum(a_losses), 0)::BIGINT AS away_team_losses
FROM matchups LEFT JOIN shared USING (sport, season, home_id, away_id) GROUP BY ALL
