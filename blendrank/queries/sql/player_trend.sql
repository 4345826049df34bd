SELECT row_number() OVER (ORDER BY date, index) AS point_no, player, date, adp, overall_rank, position_rank
FROM player_summary
WHERE player = 'DJ Quorvane'
