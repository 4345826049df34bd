SELECT display_name, team_abbr, position, gsis_id FROM players
