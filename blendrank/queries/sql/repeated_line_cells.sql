SELECT player, date, stat, count(DISTINCT line_id) AS n_rows, count(DISTINCT line) AS n_numbers,
    min(line) AS low, max(line) AS high, count(DISTINCT line) > 1 AS conflict
FROM numbered_lines
GROUP BY ALL
HAVING n_rows > 1
