SELECT player, team, position, date, espn_projections_l2, vegas_projections_l2 FROM build_projections
