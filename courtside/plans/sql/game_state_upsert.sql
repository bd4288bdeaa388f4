SELECT sport, game_id, home_team_id, away_team_id, home_score, away_score, period, status,
       snapshot_id,
       timezone('UTC', min(fetched_at) OVER game) AS first_seen_at,
       timezone('UTC', max(fetched_at) OVER game) AS last_seen_at,
       count(*) OVER game AS sightings
FROM {{sightings}}
WINDOW game AS (PARTITION BY sport, game_id)
QUALIFY snapshot_id = max(snapshot_id) OVER game
