WITH members AS (
    SELECT sport, team_id, season, conference_id
    FROM {{sides}} WHERE team_id IS NOT NULL AND conference_id IS NOT NULL
    GROUP BY sport, team_id, season, conference_id
    QUALIFY row_number() OVER (
        PARTITION BY sport, team_id, season ORDER BY count(*) DESC, conference_id) = 1
), islands AS (
    SELECT *, season - row_number() OVER (
        PARTITION BY sport, team_id, conference_id ORDER BY season) AS island
    FROM members
)
SELECT sport, team_id, conference_id, min(season) AS first_season, max(season) AS last_season,
       lag(conference_id) OVER (PARTITION BY sport, team_id ORDER BY min(season))
           AS previous_conference_id
FROM islands GROUP BY sport, team_id, conference_id, island
