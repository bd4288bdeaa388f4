WITH played AS (
    SELECT sport, season, conference_id, team_id, won, is_conf_game,
           date_trunc('week', game_date)::DATE AS week
    FROM {{sides}} WHERE completed AND team_id IS NOT NULL AND game_date IS NOT NULL
), totals AS (
    SELECT sport, season, conference_id, week_start, team_id,
           count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           count(*) FILTER (won AND is_conf_game) AS conf_wins,
           count(*) FILTER (NOT won AND is_conf_game) AS conf_losses
    FROM (SELECT DISTINCT sport, season, conference_id, week AS week_start FROM played)
    JOIN played USING (sport, season, conference_id)
    WHERE week <= week_start GROUP BY ALL
)
SELECT *, rank() OVER (
    PARTITION BY sport, season, conference_id, week_start
    ORDER BY round_even(1000 * conf_wins / greatest(conf_wins + conf_losses, 1), 0) DESC,
             round_even(1000 * wins / (wins + losses), 0) DESC)::INT AS standing
FROM totals
