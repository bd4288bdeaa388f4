-- The sides of each season's newest release.
SELECT * FROM {{all_sides}}
QUALIFY release_id = max(release_id) OVER (PARTITION BY sport, season)
