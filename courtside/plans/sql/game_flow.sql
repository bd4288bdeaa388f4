WITH polls AS (
    SELECT sport, game_id, status, home_score - away_score AS margin,
           row_number() OVER (ORDER BY snapshot_id, event_pos, competition_pos) AS poll_no
    FROM {{numeric_rows}}
), compared AS (
    SELECT *, lag(margin) OVER (PARTITION BY sport, game_id, margin = 0 ORDER BY poll_no) AS earlier
    FROM polls
)
SELECT sport, game_id, count(*) AS observations,
       count(*) FILTER (sign(margin) <> sign(earlier)) AS lead_changes,
       greatest(max(margin), 0) AS largest_home_lead,
       greatest(max(-margin), 0) AS largest_away_lead,
       CASE last(sign(margin) * (status LIKE 'Final%')::INT ORDER BY poll_no)
           WHEN 1 THEN largest_away_lead WHEN -1 THEN largest_home_lead END AS comeback
FROM compared GROUP BY sport, game_id
