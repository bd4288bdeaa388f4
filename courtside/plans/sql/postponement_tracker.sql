WITH reports AS (
    SELECT *, lower(trim(status_type_name)) AS status,
           release_id IS NOT DISTINCT FROM max(release_id) OVER (PARTITION BY sport, season) AS newest
    FROM (FROM schedule_releases UNION ALL BY NAME FROM schedules)
)
SELECT sport, season, game_id, min(game_date) FILTER (status = 'postponed') AS original_date,
       CASE WHEN bool_or(newest AND status_type_completed) THEN 'played'
            WHEN bool_or(newest AND status = 'canceled') THEN 'canceled'
            WHEN bool_or(newest AND status = 'scheduled') THEN 'rescheduled'
            WHEN bool_or(newest) THEN 'pending' ELSE 'withdrawn' END AS outcome,
       CASE outcome WHEN 'played' THEN max(game_date) FILTER (newest AND status_type_completed)
                    WHEN 'rescheduled' THEN max(game_date) FILTER (newest AND status = 'scheduled')
       END AS new_date,
       (new_date - original_date)::INT AS days_moved
FROM reports WHERE game_id IS NOT NULL
GROUP BY sport, season, game_id HAVING bool_or(status = 'postponed')
