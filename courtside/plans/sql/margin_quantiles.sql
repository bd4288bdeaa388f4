WITH margins AS (
    SELECT if(grouping(home_conference_id) = 1, 'season', 'conference') AS grain,
           sport, season, home_conference_id, count(*) AS games,
           list_sort(list(abs(home_score - away_score))) AS ascending
    FROM {{sides}} WHERE has_scores AND is_home
    GROUP BY GROUPING SETS ((sport, season, home_conference_id), (sport, season))
)
SELECT * EXCLUDE (ascending), ascending[(50 * games + 99) // 100] AS p50,
       ascending[(90 * games + 99) // 100] AS p90, ascending[(99 * games + 99) // 100] AS p99
FROM margins
