WITH numbered AS (
    SELECT sport, season, team_id, won, row_number() OVER (
        PARTITION BY sport, season, team_id
        ORDER BY game_date DESC, game_id DESC NULLS LAST, won DESC) AS from_end
    FROM {{sides}} WHERE completed AND team_id IS NOT NULL AND game_date IS NOT NULL
), islands AS (
    SELECT *, from_end - row_number() OVER (
        PARTITION BY sport, season, team_id, won ORDER BY from_end) AS island
    FROM numbered
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY sport, season, team_id, won, island) AS streak
    FROM islands
)
SELECT sport, season, team_id, count(*) AS games,
       arg_min(if(won, 'W', 'L') || streak, from_end) AS current_streak,
       max(if(won, streak, 0)) AS longest_win_streak,
       max(if(won, 0, streak)) AS longest_loss_streak,
       count(*) FILTER (won AND from_end <= 10) || '-'
           || count(*) FILTER (NOT won AND from_end <= 10) AS last_ten
FROM streaks GROUP BY ALL
