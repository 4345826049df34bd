SELECT player, stat, valid_from, lead(valid_from) OVER (PARTITION BY player, stat ORDER BY valid_from) AS valid_to,
    max(date) AS last_seen, line, count(*) AS n_dates
FROM (
    SELECT *, max(if(moved IS NOT false, date, NULL)) OVER (PARTITION BY player, stat ORDER BY date) AS valid_from
    FROM daily_lines
)
GROUP BY player, stat, valid_from, line
