WITH steps AS (
    SELECT sport, group_id, snapshot_id,
           lag(snapshot_id) OVER (PARTITION BY sport, group_id ORDER BY snapshot_id)
               AS previous_snapshot_id
    FROM {{documents}} WHERE readable
), states AS (
    SELECT snapshot_id AS seen_in, game_id,
           struct_pack(home_team_id, away_team_id, home_score, away_score, period, status) AS state
    FROM {{sightings}}
), changes AS (
    SELECT snapshot_id, game_id,
           CASE WHEN earlier.seen_in IS NULL THEN 'added'
                WHEN later.seen_in IS NULL THEN 'removed' ELSE 'changed' END AS change_type
    FROM (SELECT * FROM steps JOIN states ON seen_in = snapshot_id) AS later
    FULL JOIN (SELECT * FROM steps JOIN states ON seen_in = previous_snapshot_id) AS earlier
        USING (snapshot_id, game_id)
    WHERE earlier.state IS DISTINCT FROM later.state
)
SELECT * FROM steps JOIN changes USING (snapshot_id)
