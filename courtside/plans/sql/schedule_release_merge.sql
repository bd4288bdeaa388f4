WITH games AS (
    SELECT release_id, sport, season, game_id,
           max(release_id) OVER (PARTITION BY sport, season) AS newest,
           struct_pack(status_type_completed, game_time := timezone('UTC', game_time),
                       home_score, away_score, home_winner, away_winner) AS report
    FROM {{all_sides}} WHERE is_home
    QUALIFY game_id IS NOT NULL AND row_number() OVER (
        PARTITION BY release_id, sport, season, game_id
        ORDER BY status_type_completed DESC, game_time DESC, home_score DESC, away_score DESC,
                 home_winner DESC, away_winner DESC) = 1
)
SELECT sport, season, game_id,
       CASE WHEN held.newest IS NULL THEN 'insert'
            WHEN released.newest IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       unnest(coalesce(released.report, held.report))
FROM (SELECT * FROM games WHERE release_id IS NULL AND newest IS NOT NULL) AS held
FULL JOIN (SELECT * FROM games WHERE release_id = newest) AS released USING (sport, season, game_id)
WHERE held.report IS DISTINCT FROM released.report
