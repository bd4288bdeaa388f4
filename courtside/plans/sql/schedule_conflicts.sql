WITH bookings AS (
    SELECT DISTINCT sport, season, team_id, game_id, timezone('UTC', game_time) AS game_time
    FROM {{sides}}
)
SELECT a.*, b.game_id AS other_game_id, b.game_time AS other_game_time,
       abs(epoch_us(a.game_time) - epoch_us(b.game_time)) // 60000000 AS gap_minutes
FROM bookings AS a JOIN bookings AS b USING (sport, season, team_id)
WHERE a.game_id < b.game_id AND gap_minutes < 20 * 60
