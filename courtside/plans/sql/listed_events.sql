SELECT snapshot_id, sport, group_id, event_pos, game_id FROM {{events}}
