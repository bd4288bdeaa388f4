SELECT * EXCLUDE (season), (row_number() OVER (
    PARTITION BY sport ORDER BY conf_win_pct DESC, win_pct DESC, team_id NULLS FIRST) - 1)::INT
        AS row_pos
FROM {{records}} WHERE sport IN ('wbb', 'mbb') AND season = 2026 AND conference_id = 10
