SELECT player, team, position,
    pass_tds_espn, pass_yards_espn, ints_espn, rush_yards_espn,
    rush_tds_espn, receptions_espn, rec_yards_espn, rec_tds_espn,
    date,
    -2 * ints_espn + 6 * pass_tds_espn + 0.04 * pass_yards_espn + 6 * rec_tds_espn + 0.1 * rec_yards_espn
        + 0.5 * receptions_espn + 6 * rush_tds_espn + 0.1 * rush_yards_espn AS espn_projections_l1,
    -2 * ints_espn + 4 * pass_tds_espn + 0.04 * pass_yards_espn + 6 * rec_tds_espn + 0.1 * rec_yards_espn
        + receptions_espn + 6 * rush_tds_espn + 0.1 * rush_yards_espn AS espn_projections_l2,
    pass_tds_dk, pass_yards_dk, ints_dk, rec_tds_dk, rec_yards_dk, receptions_dk, rush_tds_dk, rush_yards_dk,
    -2 * ints_dk + 6 * pass_tds_dk + 0.04 * pass_yards_dk + 6 * rec_tds_dk + 0.1 * rec_yards_dk
        + 0.5 * receptions_dk + 6 * rush_tds_dk + 0.1 * rush_yards_dk AS vegas_projections_l1,
    -2 * ints_dk + 4 * pass_tds_dk + 0.04 * pass_yards_dk + 6 * rec_tds_dk + 0.1 * rec_yards_dk
        + receptions_dk + 6 * rush_tds_dk + 0.1 * rush_yards_dk AS vegas_projections_l2
FROM join_baseline_blended
