-- Each game's last row in each document.
SELECT * FROM {{game_rows}} WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, game_id ORDER BY event_pos DESC, competition_pos DESC) = 1
