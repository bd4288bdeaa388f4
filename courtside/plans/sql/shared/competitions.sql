WITH listed AS (
    SELECT * EXCLUDE (event), json_extract(event, '$.competitions[*]') AS items FROM {{events}}
)
SELECT *, json_extract(competition, '$.competitors[*]') AS competitors
FROM (
    SELECT * EXCLUDE (items),
           unnest(range(len(items)))::INT AS competition_pos, unnest(items) AS competition
    FROM listed
)
