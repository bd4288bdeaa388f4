WITH sizes AS (
    SELECT snapshot_id, count(*) AS games,
           count(*) FILTER ((game_id <> '' AND home_team_id <> '' AND away_team_id <> ''
                             AND home_score <> '' AND away_score <> '') IS NOT TRUE) AS incomplete
    FROM {{game_rows}} GROUP BY ALL
)
SELECT snapshot_id, sport, group_id,
       CASE WHEN coalesce(body, '') = '' THEN 'missing'
            WHEN NOT readable THEN 'malformed'
            WHEN json_type(doc, '$.events') IS DISTINCT FROM 'ARRAY' THEN 'no_events'
            WHEN games IS NULL THEN 'empty'
            WHEN incomplete > 0 THEN 'incomplete'
            ELSE 'ok' END AS verdict,
       CASE WHEN readable THEN coalesce(games, 0) END AS game_rows,
       CASE WHEN readable THEN coalesce(incomplete, 0) END AS incomplete_rows
FROM {{documents}} LEFT JOIN sizes USING (snapshot_id)
