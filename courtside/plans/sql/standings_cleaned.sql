WITH taken AS (
    SELECT * FROM {{sides}} WHERE decided AND game_id IS NOT NULL
), members AS (
    SELECT sport, season, team_id, conference_id
    FROM taken WHERE conference_id IS NOT NULL GROUP BY sport, season, team_id, conference_id
    QUALIFY row_number() OVER (
        PARTITION BY sport, season, team_id
        ORDER BY count(DISTINCT game_id) DESC, conference_id) = 1
), kept AS (
    SELECT sport, season, team_id, opponent_id FROM taken WHERE won
    QUALIFY row_number() OVER (
        PARTITION BY sport, season, game_id
        ORDER BY game_time DESC, team_id DESC, opponent_id DESC) = 1
), outcomes AS (
    SELECT *, true AS won FROM kept
    UNION ALL
    SELECT sport, season, opponent_id, team_id, false FROM kept
)
SELECT o.sport, o.season, o.team_id, own.conference_id,
       count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       count(*) FILTER (won AND own.conference_id = other.conference_id) AS conf_wins,
       count(*) FILTER (NOT won AND own.conference_id = other.conference_id) AS conf_losses
FROM outcomes AS o
LEFT JOIN members AS own USING (sport, season, team_id)
LEFT JOIN members AS other
    ON other.sport = o.sport AND other.season = o.season AND other.team_id = o.opponent_id
GROUP BY ALL
