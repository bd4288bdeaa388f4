WITH listed AS (
    SELECT snapshot_id, event_pos, competition_pos,
           unnest(range(len(competitors)))::INT AS competitor_pos, unnest(competitors) AS competitor
    FROM {{competitions}}
)
SELECT * EXCLUDE (competitor), json_extract_string(competitor, '$.homeAway') AS side,
       json_extract_string(competitor, '$.team.id') AS team_id,
       json_extract_string(competitor, '$.score') AS score
FROM listed
