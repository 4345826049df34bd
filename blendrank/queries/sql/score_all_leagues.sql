WITH scored AS (
    SELECT league_id, player, team, position,
        round(max(
            w_pass_tds * coalesce(pass_tds_dk, pass_tds_espn) + w_pass_yards * coalesce(pass_yards_dk, pass_yards_espn)
            + w_ints * coalesce(ints_dk, ints_espn) + w_rush_yards * coalesce(rush_yards_dk, rush_yards_espn)
            + w_rush_tds * coalesce(rush_tds_dk, rush_tds_espn)
            + w_receptions * coalesce(receptions_dk, receptions_espn)
            + w_rec_yards * coalesce(rec_yards_dk, rec_yards_espn) + w_rec_tds * coalesce(rec_tds_dk, rec_tds_espn)
        ), 6) AS points
    FROM latest_projections, league_rules
    WHERE player IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    rank() OVER (PARTITION BY league_id ORDER BY points DESC)
        + (count(*) OVER (PARTITION BY league_id, points) - 1) / 2 AS overall_rank,
    CASE WHEN position IS NOT NULL THEN
        rank() OVER (PARTITION BY league_id, position ORDER BY points DESC)
            + (count(*) OVER (PARTITION BY league_id, position, points) - 1) / 2
    END AS position_rank
FROM scored
WHERE points IS NOT NULL
