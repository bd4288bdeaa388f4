SELECT * REPLACE (timezone('UTC', game_time) AS game_time)
FROM schedules WHERE status_type_completed
