SELECT team, count(*) AS n_rows, upper(team) AS joined_as FROM adp_raw GROUP BY team
