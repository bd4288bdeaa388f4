SELECT *,
       rank() OVER (PARTITION BY sport, season, conference_id
                    ORDER BY conf_win_pct DESC, win_pct DESC)::INT AS standing
FROM {{records}}
