SELECT * EXCLUDE (snapshot_id, event_pos, competition_pos) FROM {{board_rows}} WHERE row_pos < 10
