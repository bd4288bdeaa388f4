SELECT sport, season, conference_id, conference_name, team_id, team_name,
       rank() OVER (PARTITION BY sport, season, conference_id
                    ORDER BY conf_win_pct DESC, win_pct DESC)::INT AS standing,
       conf_display, conf_win_pct, win_pct
FROM {{records}} LEFT JOIN teams USING (team_id) LEFT JOIN conferences USING (conference_id)
WHERE team_id IS NOT NULL AND conference_id IS NOT NULL
QUALIFY standing <= 3
