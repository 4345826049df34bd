SELECT player, stat, line, date, line_id
FROM numbered_lines
WHERE player IS NOT NULL AND line IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player, stat ORDER BY date DESC, captured_at DESC, line_id DESC) = 1
