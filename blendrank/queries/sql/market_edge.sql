WITH edges AS (
    SELECT date, player, team, position,
        round(max(vegas_projections_l1) - max(espn_projections_l1), 6) AS edge_l1,
        round(max(vegas_projections_l2) - max(espn_projections_l2), 6) AS edge_l2
    FROM build_projections
    WHERE player IS NOT NULL AND vegas_projections_l1 IS NOT NULL AND espn_projections_l1 IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    rank() OVER (PARTITION BY date, position ORDER BY edge_l1 DESC)
        + (count(*) OVER (PARTITION BY date, position, edge_l1) - 1) / 2 AS edge_rank
FROM edges
