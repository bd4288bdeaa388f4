WITH latest AS (
    SELECT sport, game_id, status = 'Halftime' AS at_half, home_score - away_score AS margin
    FROM {{numeric_rows}} WHERE status = 'Halftime' OR status LIKE 'Final%'
    QUALIFY row_number() OVER (PARTITION BY sport, game_id, at_half
                               ORDER BY snapshot_id DESC, event_pos DESC, competition_pos DESC) = 1
)
SELECT sport, h.margin > 0 AS home_leads, abs(h.margin) AS lead_points, count(*) AS games,
       count(*) FILTER (sign(h.margin) = sign(f.margin)) AS leader_wins,
       leader_wins / games AS hold_share
FROM latest AS h JOIN latest AS f USING (sport, game_id)
WHERE h.at_half AND NOT f.at_half AND h.margin <> 0 AND f.margin <> 0
GROUP BY sport, home_leads, lead_points
