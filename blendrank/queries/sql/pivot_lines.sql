SELECT player, date,
    coalesce(ints, 0) AS ints,
    coalesce(pass_tds, 0) AS pass_tds,
    coalesce(pass_yards, 0) AS pass_yards,
    coalesce(rec_tds, 0) AS rec_tds,
    coalesce(rec_yards, 0) AS rec_yards,
    coalesce(receptions, 0) AS receptions,
    coalesce(rush_tds, 0) AS rush_tds,
    coalesce(rush_yards, 0) AS rush_yards
FROM lowercase_columns
