SELECT player, stat, arg_min(line, date) AS opening, arg_max(line, date) AS closing,
    min(line) AS low, max(line) AS high,
    count(*) AS n_dates, count(*) FILTER (moved) AS n_moves, max(date) FILTER (moved) AS last_move_date
FROM daily_lines
GROUP BY ALL
