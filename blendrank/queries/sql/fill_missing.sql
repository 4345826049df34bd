SELECT row_id, player, team, position, date,
    coalesce(pass_tds, 0) AS pass_tds,
    coalesce(pass_yards, 0) AS pass_yards,
    coalesce(ints, 0) AS ints,
    coalesce(rush_yards, 0) AS rush_yards,
    coalesce(rush_tds, 0) AS rush_tds,
    coalesce(receptions, 0) AS receptions,
    coalesce(rec_yards, 0) AS rec_yards,
    coalesce(rec_tds, 0) AS rec_tds
FROM cast_lenient
