SELECT b.player, b.date, stat, arg_max(line, c.date) AS line, max(c.date) AS line_date
FROM (SELECT DISTINCT player, date FROM baseline_raw) b
JOIN line_cells c ON c.player = b.player AND c.date BETWEEN b.date - 7 AND b.date AND c.line <> 0
GROUP BY b.player, b.date, stat
HAVING max(c.date) < b.date
