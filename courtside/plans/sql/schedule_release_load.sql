WITH held AS (
    SELECT * FROM {{all_sides}} WHERE is_home
    QUALIFY release_id IS NOT DISTINCT FROM max(release_id) OVER (PARTITION BY sport, season)
)
SELECT sport, season, game_date, release_id, count(*) AS row_count,
       count(*) FILTER (completed) AS completed_rows,
       count(*) FILTER (completed AND won) AS home_wins, count(DISTINCT game_id) AS games
FROM held GROUP BY ALL
