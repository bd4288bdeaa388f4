SELECT snapshot_id, event_pos, competition_pos, game_id FROM {{competitions}}
