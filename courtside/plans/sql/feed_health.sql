WITH fetches AS (
    SELECT * EXCLUDE (body, doc),
           row_number() OVER (PARTITION BY sport, group_id ORDER BY snapshot_id)
               - row_number() OVER (PARTITION BY sport, group_id, readable ORDER BY snapshot_id)
               AS island
    FROM {{documents}}
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY sport, group_id, readable, island) AS run,
           EXISTS (
               SELECT 1 FROM scoreboard_docs AS d
               WHERE d.sport = f.sport AND d.group_id = f.group_id
                 AND d.snapshot_id > f.snapshot_id AND d.landed_at < f.landed_at
           ) AS was_overtaken
    FROM fetches AS f
)
SELECT sport, group_id, count(*) AS documents, count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 60 SECONDS) AS late,
       count(*) FILTER (was_overtaken) AS overtaken,
       max(if(readable, 0, run)) AS longest_failure_run,
       timezone('UTC', max(fetched_at) FILTER (readable)) AS last_good_at,
       ((SELECT epoch_us(max(fetched_at)) FROM scoreboard_docs) - epoch_us(last_good_at)) // 1000000
           AS stale_seconds
FROM judged GROUP BY sport, group_id
