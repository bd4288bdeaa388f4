WITH sizes AS (SELECT snapshot_id, count(*) AS games FROM {{game_rows}} GROUP BY ALL)
SELECT sport, group_id, count(*) FILTER (readable) AS documents,
       coalesce(sum(games), 0)::BIGINT AS game_rows,
       arg_max(coalesce(games, 0), snapshot_id) FILTER (readable) AS current_games
FROM {{documents}} LEFT JOIN sizes USING (snapshot_id) GROUP BY ALL
