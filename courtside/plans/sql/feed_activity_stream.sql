WITH windowed AS (
    SELECT sport, snapshot_id, readable,
           time_bucket(INTERVAL 15 MINUTES, timezone('UTC', fetched_at))
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{documents}}
), in_play AS (
    SELECT snapshot_id, game_id FROM {{game_rows}} WHERE period >= 1 AND status NOT LIKE 'Final%'
)
SELECT sport, window_start, count(DISTINCT snapshot_id) AS documents,
       count(DISTINCT snapshot_id) FILTER (NOT readable) AS unreadable,
       count(DISTINCT game_id) AS live_games
FROM windowed LEFT JOIN in_play USING (snapshot_id) GROUP BY ALL
