SELECT gsis_id, player, team, position, date, adp
FROM player_summary
QUALIFY row_number() OVER (PARTITION BY gsis_id ORDER BY date, index) = 1
