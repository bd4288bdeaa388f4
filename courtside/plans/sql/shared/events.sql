WITH listed AS (
    SELECT snapshot_id, sport, group_id, fetched_at, json_extract(doc, '$.events[*]') AS items
    FROM {{documents}} WHERE readable
)
SELECT *, json_extract_string(event, '$.id') AS game_id
FROM (
    SELECT * EXCLUDE (items),
           unnest(range(len(items)))::INT AS event_pos, unnest(items) AS event
    FROM listed
)
