SELECT CASE grouping(sport, season, home_conference_id)
           WHEN 0 THEN 'conference' WHEN 1 THEN 'season' WHEN 3 THEN 'sport' ELSE 'all'
       END AS grain,
       sport, season, home_conference_id, count(*) AS games,
       count(*) FILTER (home_winner) AS home_wins, home_wins / games AS home_win_share,
       avg(home_score::BIGINT - away_score) FILTER (home_score > 0 AND away_score > 0)
           AS mean_margin
FROM schedules WHERE status_type_completed AND neutral_site IS NOT TRUE
GROUP BY ROLLUP (sport, season, home_conference_id) HAVING games > 0
