SELECT line_id, player, stat, date, line, median(line) OVER (PARTITION BY player, stat) AS median_line
FROM (SELECT DISTINCT * FROM numbered_lines WHERE player IS NOT NULL AND line > 0)
QUALIFY line > 2 * median_line OR line < median_line / 2
