-- Both sides of every row of every season file. The first landing has a null release_id.
WITH files AS (
    SELECT NULL::BIGINT AS release_id, * FROM schedules
    UNION ALL BY NAME
    SELECT * EXCLUDE (released_at) FROM schedule_releases
), sides AS (
    SELECT *, true AS is_home, home_id AS team_id, away_id AS opponent_id, home_winner AS flag,
           home_conference_id AS conference_id, away_conference_id AS opponent_conference_id,
           home_score AS scored, away_score AS allowed
    FROM files
    UNION ALL
    SELECT *, false, away_id, home_id, away_winner, away_conference_id, home_conference_id,
           away_score, home_score
    FROM files
)
SELECT *,
       flag IS TRUE AS won,
       conference_id = opponent_conference_id AS is_conf_game,
       status_type_completed IS TRUE AS completed,
       (status_type_name = 'scheduled' AND NOT completed) IS TRUE AS upcoming,
       (completed AND home_id <> away_id
        AND (home_winner IS TRUE) <> (away_winner IS TRUE)) IS TRUE AS decided,
       (completed AND home_score > 0 AND away_score > 0) IS TRUE AS has_scores
FROM sides
