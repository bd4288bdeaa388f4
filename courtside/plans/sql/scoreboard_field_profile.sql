WITH RECURSIVE walk AS (
    SELECT sport, snapshot_id, fetched_at, '$' AS json_path, doc AS node
    FROM {{documents}} WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT sport, snapshot_id, fetched_at,
           json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM walk
)
SELECT sport, json_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS occurrences, count(DISTINCT snapshot_id) AS documents,
       timezone('UTC', min(fetched_at)) AS first_seen_at,
       timezone('UTC', max(fetched_at)) AS last_seen_at
FROM walk WHERE json_path <> '$' GROUP BY ALL
