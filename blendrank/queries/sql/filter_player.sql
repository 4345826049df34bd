SELECT replace(player, '.', '') AS player, date, adp, overall_rank, position_rank
FROM build_adp
WHERE replace(player, '.', '') = 'DJ Quorvane'
