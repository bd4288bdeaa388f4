SELECT snapshot_id, sport, group_id, http_status, body FROM scoreboard_docs WHERE group_id = 10
