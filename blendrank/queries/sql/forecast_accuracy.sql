WITH results AS (
    SELECT player, team, position,
        CAST(-2 * ints + 6 * pass_tds + 0.04 * pass_yards + 6 * rec_tds + 0.1 * rec_yards
            + 0.5 * receptions + 6 * rush_tds + 0.1 * rush_yards AS DOUBLE) AS points
    FROM season_results
), errors AS (
    SELECT date, p.position, abs(points - espn_projections_l1) AS baseline, abs(points - vegas_projections_l1) AS blend
    FROM results r
    JOIN build_projections p
        ON p.player = r.player AND p.team IS NOT DISTINCT FROM r.team AND p.position IS NOT DISTINCT FROM r.position
)
SELECT date, position, count(*) AS n_pairs, avg(baseline) AS mae_baseline, avg(blend) AS mae_blend,
    count(*) FILTER (round(blend, 6) < round(baseline, 6)) AS n_blend_closer
FROM errors
WHERE baseline IS NOT NULL AND blend IS NOT NULL
GROUP BY ALL
