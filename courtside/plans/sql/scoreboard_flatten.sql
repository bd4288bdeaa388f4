SELECT * EXCLUDE (fetched_at) FROM {{game_rows}}
