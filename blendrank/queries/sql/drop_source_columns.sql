SELECT player, team, position, date, pass_tds, pass_yards, ints, rush_yards, rush_tds, receptions, rec_yards, rec_tds
FROM blend_fallback
