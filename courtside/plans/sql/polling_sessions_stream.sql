WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY sport, group_id ORDER BY fetched_at)
                  + INTERVAL 45 MINUTES AS after_gap
    FROM scoreboard_docs
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sport, group_id ORDER BY fetched_at)
                  AS session_no
    FROM gaps
)
SELECT sport, group_id, timezone('UTC', min(fetched_at)) AS session_start,
       timezone('UTC', max(fetched_at)) AS session_end, count(*) AS documents,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_fetches
FROM numbered GROUP BY sport, group_id, session_no
