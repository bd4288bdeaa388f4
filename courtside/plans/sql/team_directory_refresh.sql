WITH listed AS (
    SELECT snapshot_id, event_pos, competition_pos,
           unnest(range(len(competitors))) AS competitor_pos, unnest(competitors) AS competitor
    FROM {{competitions}}
), described AS (
    SELECT *, json_extract_string(competitor, '$.team.id') AS id,
           CASE WHEN json_type(competitor, '$.team.displayName') = 'VARCHAR'
                THEN trim(json_extract_string(competitor, '$.team.displayName'), ' ') END AS name
    FROM listed
), sighted AS (
    SELECT try_cast(id AS BIGINT) AS team_id, count(*) AS times,
           last(name ORDER BY snapshot_id, event_pos, competition_pos, competitor_pos)
               FILTER (name <> '') AS shown
    FROM described WHERE try_cast(id AS BIGINT)::VARCHAR = id GROUP BY ALL
)
SELECT coalesce(teams.team_id, sighted.team_id) AS team_id,
       coalesce(shown, teams.team_name) AS team_name, abbreviation, teams.team_name AS previous_name,
       CASE WHEN teams.team_id IS NULL THEN 'insert'
            WHEN shown IS NULL OR shown = teams.team_name THEN 'keep' ELSE 'update' END AS change_type,
       coalesce(times, 0) AS sightings
FROM teams FULL JOIN sighted ON teams.team_id = sighted.team_id
