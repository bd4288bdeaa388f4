SELECT snapshot_id, event_pos, competition_pos, period, status FROM {{game_rows}}
