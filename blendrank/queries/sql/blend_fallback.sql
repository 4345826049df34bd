SELECT *,
    if(pass_tds_vegas = 0, pass_tds_espn, pass_tds_vegas) AS pass_tds,
    if(pass_yards_vegas = 0, pass_yards_espn, pass_yards_vegas) AS pass_yards,
    if(ints_vegas = 0, ints_espn, ints_vegas) AS ints,
    if(rush_yards_vegas = 0, rush_yards_espn, rush_yards_vegas) AS rush_yards,
    if(rush_tds_vegas = 0, rush_tds_espn, rush_tds_vegas) AS rush_tds,
    if(receptions_vegas = 0, receptions_espn, receptions_vegas) AS receptions,
    if(rec_yards_vegas = 0, rec_yards_espn, rec_yards_vegas) AS rec_yards,
    if(rec_tds_vegas = 0, rec_tds_espn, rec_tds_vegas) AS rec_tds
FROM join_lines_baseline
