SELECT player, team, position, espn_projections_l1, vegas_projections_l1 FROM latest_projections
