WITH scored AS (
    SELECT player, team, position,
        round(max(coalesce(vegas_projections_l1, espn_projections_l1)), 6) AS points_l1,
        round(max(coalesce(vegas_projections_l2, espn_projections_l2)), 6) AS points_l2,
        count(vegas_projections_l1) > 0 AS blended
    FROM latest_projections
    WHERE player IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, min(a.adp) AS adp
FROM scored s
LEFT JOIN adp_board a ON replace(a.player, '.', '') = replace(s.player, '.', '')
    AND a.team IS NOT DISTINCT FROM s.team AND a.position IS NOT DISTINCT FROM s.position
WHERE points_l1 IS NOT NULL
GROUP BY ALL
