SELECT * FROM {{all_sides}} WHERE release_id IS NULL
