SELECT replace(display_name, '.', '') AS player, team_abbr AS team, position, gsis_id FROM players
