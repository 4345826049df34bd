SELECT player, gsis_id FROM player_directory WHERE player = 'DJ Quorvane'
