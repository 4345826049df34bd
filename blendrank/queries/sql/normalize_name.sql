SELECT player, count(*) AS n_rows, replace(player, '.', '') AS joined_as FROM adp_raw GROUP BY player
