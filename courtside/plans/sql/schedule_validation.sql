WITH facts AS (
    SELECT *, status_type_completed AS done,
           count(game_id) OVER (PARTITION BY sport, season, game_id) AS copies,
           (home_winner IS TRUE) <> (away_winner IS TRUE) AS one_winner,
           (home_score > 0 AND away_score > 0) IS TRUE AS has_scores
    FROM schedules
), checked AS (
    SELECT sport, season, game_id, home_id, away_id, unnest([
        CASE WHEN game_id IS NULL THEN 'missing_game_id' END,
        CASE WHEN copies > 1 THEN 'repeated_game_id' END,
        CASE WHEN done IS NULL THEN 'unknown_status' END,
        CASE WHEN done AND (home_id IS NULL OR away_id IS NULL) THEN 'missing_team' END,
        CASE WHEN done AND home_id = away_id THEN 'same_team' END,
        CASE WHEN done AND NOT one_winner THEN 'no_single_winner' END,
        CASE WHEN done AND NOT has_scores THEN 'bad_score' END,
        CASE WHEN done AND one_winner AND has_scores
              AND (home_winner AND home_score <= away_score
                   OR away_winner AND away_score <= home_score)
             THEN 'winner_contradicts_score' END
    ]) AS rule_name
    FROM facts
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
