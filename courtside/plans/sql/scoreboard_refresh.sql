SELECT * EXCLUDE (group_id, row_pos) FROM {{board_rows}} WHERE group_id = 10
