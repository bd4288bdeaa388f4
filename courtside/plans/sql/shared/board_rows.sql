SELECT * EXCLUDE (fetched_at),
       (row_number() OVER (PARTITION BY snapshot_id ORDER BY event_pos, competition_pos) - 1)::INT
           AS row_pos
FROM {{game_rows}} WHERE snapshot_id IN (SELECT snapshot_id FROM {{boards}})
