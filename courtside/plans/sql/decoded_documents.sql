SELECT snapshot_id, sport, group_id, readable,
       CASE WHEN readable AND json_type(doc, '$.events') = 'ARRAY'
            THEN json_array_length(doc, '$.events')::INT END AS event_count
FROM {{documents}}
