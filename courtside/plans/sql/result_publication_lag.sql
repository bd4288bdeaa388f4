WITH shown AS (
    SELECT g.sport, TRY_CAST(game_id AS BIGINT) AS game_id,
           timezone('UTC', min(landed_at)) AS shown_at
    FROM {{game_rows}} AS g JOIN scoreboard_docs USING (snapshot_id)
    WHERE status LIKE 'Final%' AND TRY_CAST(g.game_id AS BIGINT)::VARCHAR = g.game_id
    GROUP BY ALL
), released AS (
    SELECT sport, game_id, timezone('UTC', min(released_at)) AS released_at
    FROM schedule_releases WHERE status_type_completed GROUP BY ALL
)
SELECT *, floor((epoch_us(released_at) - epoch_us(shown_at)) / 60000000)::BIGINT AS lag_minutes
FROM shown
ANTI JOIN (SELECT * FROM schedules WHERE status_type_completed) USING (sport, game_id)
LEFT JOIN released USING (sport, game_id)
