SELECT * FROM {{sightings}}
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY sport, game_id)
