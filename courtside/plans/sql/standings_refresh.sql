SELECT *,
       rank() OVER (PARTITION BY sport, season ORDER BY conf_win_pct DESC, win_pct DESC)::INT
           AS standing
FROM {{records}} WHERE conference_id = 10
