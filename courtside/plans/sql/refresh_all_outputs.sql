WITH files AS (
    SELECT sport, unnest(['records', 'scoreboard']) AS data_type
    FROM (VALUES ('wbb'), ('mbb')) AS sports (sport)
), sizes AS (
    SELECT sport, 'records' AS data_type,
           count(DISTINCT [team_id]) FILTER (completed AND conference_id = 10) AS row_count
    FROM {{sides}} WHERE season = 2026 GROUP BY ALL
    UNION ALL
    SELECT b.sport, 'scoreboard', count(row_pos)
    FROM {{boards}} AS b LEFT JOIN {{board_rows}} USING (snapshot_id)
    WHERE b.group_id = 10 GROUP BY ALL
)
SELECT sport, data_type, sport || '_' || data_type || '.json' AS file_name, row_count
FROM files LEFT JOIN sizes USING (sport, data_type)
