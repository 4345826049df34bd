SELECT row_id, player, team, position, date,
    -2 * ints + 6 * pass_tds + 0.04 * pass_yards + 6 * rec_tds + 0.1 * rec_yards
        + 0.5 * receptions + 6 * rush_tds + 0.1 * rush_yards AS espn_projections_l1,
    -2 * ints + 4 * pass_tds + 0.04 * pass_yards + 6 * rec_tds + 0.1 * rec_yards
        + receptions + 6 * rush_tds + 0.1 * rush_yards AS espn_projections_l2
FROM cast_strict
