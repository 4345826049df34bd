SELECT b.player, b.team, b.position, b.date,
    b.pass_tds AS pass_tds_espn, l.pass_tds AS pass_tds_vegas,
    b.pass_yards AS pass_yards_espn, l.pass_yards AS pass_yards_vegas,
    b.ints AS ints_espn, l.ints AS ints_vegas,
    b.rush_yards AS rush_yards_espn, l.rush_yards AS rush_yards_vegas,
    b.rush_tds AS rush_tds_espn, l.rush_tds AS rush_tds_vegas,
    b.receptions AS receptions_espn, l.receptions AS receptions_vegas,
    b.rec_yards AS rec_yards_espn, l.rec_yards AS rec_yards_vegas,
    b.rec_tds AS rec_tds_espn, l.rec_tds AS rec_tds_vegas
FROM cast_strict b JOIN pivot_lines l ON l.player IS NOT DISTINCT FROM b.player AND l.date = b.date
