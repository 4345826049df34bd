SELECT row_number() OVER (ORDER BY round(adp, 6), player, team, position) AS place, * FROM adp_board QUALIFY place <= 10
