SELECT * EXCLUDE (row_pos) FROM {{board_rows}}
