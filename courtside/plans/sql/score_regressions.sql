WITH polls AS (
    SELECT * FROM {{numeric_rows}}
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, game_id ORDER BY event_pos DESC, competition_pos DESC) = 1
)
SELECT sport, group_id, game_id, snapshot_id, lag(snapshot_id) OVER game AS previous_snapshot_id,
       home_score - lag(home_score) OVER game AS home_change,
       away_score - lag(away_score) OVER game AS away_change
FROM polls
WINDOW game AS (PARTITION BY sport, group_id, game_id ORDER BY snapshot_id)
QUALIFY home_change < 0 OR away_change < 0
