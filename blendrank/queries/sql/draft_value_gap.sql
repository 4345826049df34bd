WITH per_league AS (
    SELECT 'l1' AS league, player, team, position, points_l1 AS points, adp FROM draft_sheet
    UNION ALL SELECT 'l2', player, team, position, points_l2, adp FROM draft_sheet
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY league, position ORDER BY points DESC)
            + (count(*) OVER (PARTITION BY league, position, points) - 1) / 2 AS points_rank,
        rank() OVER (PARTITION BY league, position ORDER BY adp)
            + (count(*) OVER (PARTITION BY league, position, adp) - 1) / 2 AS adp_rank
    FROM per_league
    WHERE adp IS NOT NULL AND position IS NOT NULL
)
SELECT *, adp_rank - points_rank AS gap FROM ranked
