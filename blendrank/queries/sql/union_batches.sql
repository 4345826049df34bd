SELECT player, team, position, date, 'adp_raw' AS table_name FROM adp_raw
UNION ALL SELECT player, team, position, date, 'baseline_raw' FROM baseline_raw
