WITH starts AS (
    SELECT *, row_number() OVER game AS poll_no,
           count(*) OVER (PARTITION BY sport, game_id) AS polls
    FROM {{sightings}}
    WINDOW game AS (PARTITION BY sport, game_id ORDER BY snapshot_id)
    QUALIFY struct_pack(home_score, away_score, period, status)
        IS DISTINCT FROM lag(struct_pack(home_score, away_score, period, status)) OVER game
)
SELECT sport, game_id, (row_number() OVER game)::INT AS version_no,
       home_score, away_score, period, status,
       timezone('UTC', fetched_at) AS valid_from,
       timezone('UTC', lead(fetched_at) OVER game) AS valid_to,
       coalesce(lead(poll_no) OVER game, polls + 1) - poll_no AS sightings
FROM starts
WINDOW game AS (PARTITION BY sport, game_id ORDER BY snapshot_id)
