WITH compared AS (
    SELECT r.*, p.wins AS previous_wins, p.losses AS previous_losses,
           r.wins - r.losses - (p.wins - p.losses) AS improvement
    FROM {{season_records}} AS r
    LEFT JOIN {{season_records}} AS p
        ON p.sport = r.sport AND p.team_id = r.team_id AND p.season = r.season - 1
)
SELECT *, CASE WHEN improvement IS NOT NULL
               THEN rank() OVER (PARTITION BY sport, season ORDER BY improvement DESC)::INT
          END AS improvement_rank
FROM compared
