WITH games AS (
    SELECT sport, season, team_id, won,
           CASE WHEN neutral_site THEN 'neutral' WHEN is_home THEN 'own' ELSE 'other' END AS court,
           status_period > if(sport = 'wbb', 4, 2) AS went_long
    FROM {{sides}} WHERE completed AND team_id IS NOT NULL
)
SELECT sport, season, team_id,
       count(*) FILTER (court = 'own' AND won) || '-'
           || count(*) FILTER (court = 'own' AND NOT won) AS own_court,
       count(*) FILTER (court = 'neutral' AND won) || '-'
           || count(*) FILTER (court = 'neutral' AND NOT won) AS neutral_court,
       count(*) FILTER (court = 'other' AND won) || '-'
           || count(*) FILTER (court = 'other' AND NOT won) AS opponent_court,
       count(*) FILTER (went_long AND won) || '-'
           || count(*) FILTER (went_long AND NOT won) AS overtime
FROM games GROUP BY ALL
