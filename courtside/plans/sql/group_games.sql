SELECT * EXCLUDE (fetched_at) FROM {{game_rows}} WHERE group_id = 10
