WITH elements AS (
    SELECT snapshot_id, row_pos, to_json(struct_pack(
        game_id, home_team_id, away_team_id, home_score, away_score, period, status
    ))::VARCHAR AS element
    FROM {{board_rows}}
)
SELECT sport, group_id, snapshot_id, count(element) AS game_count,
       concat('[', string_agg(element, ',' ORDER BY row_pos), ']') AS payload
FROM {{boards}} LEFT JOIN elements USING (snapshot_id) GROUP BY ALL
