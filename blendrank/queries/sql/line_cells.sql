-- Each cell's line; null unless its cards agree on one number.
SELECT player, date, lower(stat) AS stat, CASE WHEN count(DISTINCT line) = 1 THEN min(line) END AS line
FROM numbered_lines
WHERE stat IN ('Pass_TDs', 'Pass_Yards', 'Ints', 'Rush_Yards', 'Rush_TDs', 'Receptions', 'Rec_Yards', 'Rec_TDs')
GROUP BY ALL
