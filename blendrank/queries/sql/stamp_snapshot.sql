SELECT *, (SELECT max(date) FROM adp_raw) AS date FROM scan_players
