SELECT player, count(gsis_id) AS n_ids, string_agg(gsis_id, ',' ORDER BY gsis_id) AS gsis_ids
FROM player_directory
WHERE player IS NOT NULL
GROUP BY player
