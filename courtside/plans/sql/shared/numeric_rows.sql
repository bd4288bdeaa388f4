-- The game rows with an id and two numeric scores.
SELECT * REPLACE (TRY_CAST(home_score AS INT) AS home_score,
                  TRY_CAST(away_score AS INT) AS away_score)
FROM {{game_rows}} AS g
WHERE game_id IS NOT NULL
  AND regexp_full_match(g.home_score, '[0-9]{1,9}')
  AND regexp_full_match(g.away_score, '[0-9]{1,9}')
