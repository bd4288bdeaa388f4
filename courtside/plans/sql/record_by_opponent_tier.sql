WITH games AS (
    SELECT *, avg((NOT won)::INT) OVER (PARTITION BY sport, season, opponent_id) AS their_share
    FROM {{sides}} WHERE decided
)
SELECT sport, season, team_id,
       CASE WHEN their_share >= 0.75 THEN 1 WHEN their_share >= 0.5 THEN 2
            WHEN their_share >= 0.25 THEN 3 ELSE 4 END AS opponent_tier,
       count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       count(*) FILTER (won AND NOT is_home) AS road_wins, count(DISTINCT opponent_id) AS opponents
FROM games GROUP BY ALL
