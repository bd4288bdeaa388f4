WITH counted AS (
    SELECT *, 1 AS kept, 1 AS moved FROM {{released_sides}}
    UNION ALL
    SELECT *, 0, -1 FROM {{sides}} SEMI JOIN schedule_releases USING (sport, season)
)
SELECT sport, season, team_id, conference_id,
       sum(if(won, kept, 0))::BIGINT AS wins,
       sum(if(NOT won, kept, 0))::BIGINT AS losses,
       sum(if(won AND is_conf_game, kept, 0))::BIGINT AS conf_wins,
       sum(if(NOT won AND is_conf_game, kept, 0))::BIGINT AS conf_losses,
       sum(if(won, moved, 0))::BIGINT AS wins_change,
       sum(if(NOT won, moved, 0))::BIGINT AS losses_change,
       sum(if(won AND is_conf_game, moved, 0))::BIGINT AS conf_wins_change,
       sum(if(NOT won AND is_conf_game, moved, 0))::BIGINT AS conf_losses_change
FROM counted WHERE completed GROUP BY ALL
