SELECT player, date, adp, row_number() OVER (PARTITION BY player ORDER BY date, index) AS point_no FROM build_adp
