WITH contenders AS (
    SELECT sport, season, conference_id, team_id, count(*) FILTER (completed AND won) AS conf_wins,
           count(*) FILTER (upcoming) AS games_left, conf_wins + games_left AS max_wins
    FROM {{sides}} WHERE is_conf_game AND team_id IS NOT NULL AND (completed OR upcoming)
    GROUP BY sport, season, conference_id, team_id
)
SELECT *, greatest(max(max_wins) OVER rivals + 1 - conf_wins, 0) AS magic_number,
       CASE WHEN magic_number = 0 THEN 'clinched'
            WHEN max(conf_wins) OVER rivals > max_wins THEN 'eliminated'
            ELSE 'alive' END AS race_state
FROM contenders
WINDOW rivals AS (PARTITION BY sport, season, conference_id ORDER BY team_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
