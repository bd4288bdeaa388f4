SELECT * EXCLUDE (fetched_at), timezone('UTC', fetched_at)::DATE AS fetch_date FROM {{game_rows}}
