SELECT b.row_id, b.player, b.team, b.position, b.date,
    b.pass_tds AS pass_tds_espn, d.pass_tds AS pass_tds_dk,
    b.pass_yards AS pass_yards_espn, d.pass_yards AS pass_yards_dk,
    b.ints AS ints_espn, d.ints AS ints_dk,
    b.rush_yards AS rush_yards_espn, d.rush_yards AS rush_yards_dk,
    b.rush_tds AS rush_tds_espn, d.rush_tds AS rush_tds_dk,
    b.receptions AS receptions_espn, d.receptions AS receptions_dk,
    b.rec_yards AS rec_yards_espn, d.rec_yards AS rec_yards_dk,
    b.rec_tds AS rec_tds_espn, d.rec_tds AS rec_tds_dk
FROM cast_strict b
LEFT JOIN drop_source_columns d
    ON d.date = b.date AND d.player IS NOT DISTINCT FROM b.player
    AND d.team IS NOT DISTINCT FROM b.team AND d.position IS NOT DISTINCT FROM b.position
