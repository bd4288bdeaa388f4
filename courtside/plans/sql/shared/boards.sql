SELECT sport, group_id, max(snapshot_id) AS snapshot_id
FROM {{documents}} WHERE readable GROUP BY ALL
