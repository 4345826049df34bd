WITH terms AS (
    SELECT row_id, b.player, team, position,
        unnest(['ints', 'pass_tds', 'pass_yards', 'rec_tds',
            'rec_yards', 'receptions', 'rush_tds', 'rush_yards']) AS stat,
        unnest([-2, 6, 0.04, 6, 0.1, 0.5, 6, 0.1]) AS points,
        unnest([b.ints, b.pass_tds, b.pass_yards, b.rec_tds,
            b.rec_yards, b.receptions, b.rush_tds, b.rush_yards]) AS figure,
        unnest([l.ints, l.pass_tds, l.pass_yards, l.rec_tds,
            l.rec_yards, l.receptions, l.rush_tds, l.rush_yards]) AS line
    FROM (SELECT DISTINCT * FROM cast_strict WHERE date = (SELECT max(date) FROM cast_strict)) b
    LEFT JOIN pivot_lines l ON l.player = b.player AND l.date = b.date
    WHERE b.player IS NOT NULL
), scored AS (
    SELECT row_id, player, team, position, sum(points * figure) AS baseline_points,
        sum(points * (figure + coalesce(line_weight, 1) * (coalesce(nullif(line, 0), figure) - figure))) AS weighted
    FROM terms LEFT JOIN learn_blend_weights USING (stat)
    GROUP BY ALL
    HAVING count(figure) = 8
)
SELECT player, team, position, max(baseline_points) AS baseline_points, max(weighted) AS weighted_points
FROM scored
GROUP BY ALL
