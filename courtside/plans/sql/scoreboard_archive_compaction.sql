WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY sport, group_id ORDER BY snapshot_id)
              - row_number() OVER (PARTITION BY sport, group_id, body ORDER BY snapshot_id)
              AS island
    FROM scoreboard_docs
)
SELECT sport, group_id, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
       timezone('UTC', arg_min(fetched_at, snapshot_id)) AS first_fetched_at,
       timezone('UTC', arg_max(fetched_at, snapshot_id)) AS last_fetched_at,
       count(*) AS documents, strlen(body) AS body_bytes
FROM islands GROUP BY sport, group_id, body, island
