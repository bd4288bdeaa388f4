WITH games AS (
    SELECT sport, season, team_id, opponent_id, won::INT AS won FROM {{sides}} WHERE decided
), shares AS (
    SELECT sport, season, team_id, count(*) AS games, avg(won) AS win_share,
           coalesce(avg((
               SELECT avg(o.won) FROM games AS o
               WHERE o.sport = g.sport AND o.season = g.season
                 AND o.team_id = g.opponent_id AND o.opponent_id <> g.team_id
           )), 0) AS opp_win_share
    FROM games AS g GROUP BY sport, season, team_id
), second_order AS (
    SELECT g.sport, g.season, g.team_id, avg(opp_win_share) AS opp_opp_win_share
    FROM games AS g
    JOIN shares AS s ON s.sport = g.sport AND s.season = g.season AND s.team_id = g.opponent_id
    GROUP BY ALL
)
SELECT *, 0.25 * win_share + 0.5 * opp_win_share + 0.25 * opp_opp_win_share AS rpi
FROM shares JOIN second_order USING (sport, season, team_id)
