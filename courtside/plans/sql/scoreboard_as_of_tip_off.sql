WITH shown AS (
    SELECT s.sport, game_id, game_time, home_conference_id, max(snapshot_id) AS snapshot_id,
           arg_max(fetched_at, snapshot_id) AS fetched_at
    FROM schedules AS s
    LEFT JOIN (SELECT * EXCLUDE (body, doc) FROM {{documents}} WHERE readable) AS d
        ON d.sport = s.sport AND group_id = home_conference_id AND landed_at <= game_time
    WHERE season = 2026 AND game_id IS NOT NULL AND game_time IS NOT NULL
      AND home_conference_id IS NOT NULL
    GROUP BY ALL
)
SELECT sport, game_id, timezone('UTC', game_time) AS game_time, home_conference_id, snapshot_id,
       floor((epoch_us(game_time) - epoch_us(fetched_at)) * 0.000001)::BIGINT AS age_seconds,
       CASE WHEN snapshot_id IS NOT NULL THEN EXISTS (
           SELECT 1 FROM {{events}} AS e
           WHERE e.snapshot_id = shown.snapshot_id AND e.game_id = shown.game_id::VARCHAR
       ) END AS game_listed
FROM shown
