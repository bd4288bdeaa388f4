WITH programs AS (
    SELECT season, conference_id, team_id,
           max(conf_display) FILTER (sport = 'wbb') AS wbb_display,
           max(conf_display) FILTER (sport = 'mbb') AS mbb_display,
           round_even(1000 * sum(conf_wins) / sum(conf_games), 0) / 1000 AS conf_win_pct,
           sum(conf_wins)::BIGINT AS conf_wins, sum(conf_losses)::BIGINT AS conf_losses
    FROM {{records}} WHERE sport IN ('wbb', 'mbb') AND team_id IS NOT NULL AND conf_games > 0
    GROUP BY ALL
)
SELECT programs.*, team_name,
       rank() OVER (PARTITION BY season, conference_id ORDER BY conf_win_pct DESC)::INT AS standing
FROM programs LEFT JOIN teams USING (team_id)
