SELECT * EXCLUDE (snapshot_id, group_id, event_pos, competition_pos)
FROM {{board_rows}} WHERE sport IN ('wbb', 'mbb') AND group_id = 10
