-- The last captured line other than 0 of each day, and whether it differs from the one before.
SELECT player, stat, date, line, line <> lag(line) OVER (PARTITION BY player, stat ORDER BY date) AS moved
FROM (
    SELECT *
    FROM numbered_lines
    WHERE player IS NOT NULL AND line <> 0
    QUALIFY row_number() OVER (PARTITION BY player, stat, date ORDER BY captured_at DESC, line_id DESC) = 1
)
