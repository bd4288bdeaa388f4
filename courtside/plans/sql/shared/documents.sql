-- Every document, with whether it is a JSON object that has the expected types at the known paths.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM scoreboard_docs
), types AS (
    SELECT *,
           [json_type(doc, '$.events')]
               || json_type(doc, '$.events[*].competitions')
               || json_type(doc, '$.events[*].competitions[*].competitors') AS lists,
           json_type(doc, '$.events[*]')
               || json_type(doc, '$.events[*].competitions[*]')
               || json_type(doc, '$.events[*].competitions[*].competitors[*]')
               || json_type(doc, '$.events[*].competitions[*].competitors[*].team')
               || json_type(doc, '$.events[*].competitions[*].status')
               || json_type(doc, '$.events[*].competitions[*].status.type') AS members,
           json_type(doc, '$.events[*].id')
               || json_type(doc, '$.events[*].competitions[*].competitors[*].score')
               || json_type(doc, '$.events[*].competitions[*].competitors[*].team.id') AS ids,
           json_type(doc, '$.events[*].competitions[*].competitors[*].homeAway')
               || json_type(doc, '$.events[*].competitions[*].status.type.shortDetail')
               || json_type(doc, '$.events[*].competitions[*].status.type.description') AS labels,
           json_type(doc, '$.events[*].competitions[*].status.period') AS periods
    FROM objects
)
SELECT * EXCLUDE (lists, members, ids, labels, periods),
       (json_type(doc) = 'OBJECT'
        AND list_has_all(['NULL', 'ARRAY'], lists)
        AND list_has_all(['NULL', 'OBJECT'], members)
        AND list_has_all(['NULL', 'VARCHAR', 'BIGINT', 'UBIGINT'], ids)
        AND list_has_all(['NULL', 'VARCHAR'], labels)
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], periods)) IS TRUE AS readable
FROM types
