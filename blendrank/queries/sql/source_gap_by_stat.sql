WITH figures AS (
    SELECT DISTINCT *
    FROM cast_lenient UNPIVOT (
        figure FOR stat IN (pass_tds, pass_yards, ints, rush_yards, rush_tds, receptions, rec_yards, rec_tds)
    )
)
SELECT date, position, stat, count(*) AS n_pairs, avg(line) AS mean_line, avg(figure) AS mean_baseline,
    avg(abs(line - figure)) AS mean_abs_gap, count(*) FILTER (line > figure) AS n_line_higher
FROM figures JOIN line_cells USING (player, date, stat)
WHERE line <> 0
GROUP BY ALL
