SELECT sport, season, s.conference_id, opponent_conference_id, own.conference_name,
       other.conference_name AS opponent_conference_name, count(*) AS games,
       count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       count(*) FILTER (won AND NOT is_home) AS road_wins,
       round_even(1000 * count(*) FILTER (won) / count(*), 0) / 1000 AS win_pct
FROM {{sides}} AS s
LEFT JOIN conferences AS own ON own.conference_id = s.conference_id
LEFT JOIN conferences AS other ON other.conference_id = s.opponent_conference_id
WHERE completed AND NOT is_conf_game GROUP BY ALL
