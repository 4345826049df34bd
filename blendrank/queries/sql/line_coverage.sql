WITH cells AS (
    SELECT *
    FROM (SELECT DISTINCT date, position, player FROM baseline_raw WHERE player IS NOT NULL)
    LEFT JOIN pivot_lines USING (player, date)
)
SELECT date, position, stat, count(*) AS n_players, count(*) FILTER (line <> 0) AS n_with_line,
    count(*) FILTER (line = 0) AS n_fallback, count(*) FILTER (line IS NULL) AS n_unblended
FROM cells UNPIVOT INCLUDE NULLS (
    line FOR stat IN (pass_tds, pass_yards, ints, rush_yards, rush_tds, receptions, rec_yards, rec_tds)
)
GROUP BY ALL
