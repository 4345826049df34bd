WITH drafted AS (
    SELECT date, replace(player, '.', '') AS player, team, position, min(adp) AS adp
    FROM typed_adp
    WHERE adp IS NOT NULL
    GROUP BY ALL
), seasons AS (
    SELECT replace(player, '.', '') AS player, team, position,
        max(-2 * ints + 6 * pass_tds + 0.04 * pass_yards + 6 * rec_tds + 0.1 * rec_yards
            + 0.5 * receptions + 6 * rush_tds + 0.1 * rush_yards) AS points
    FROM season_results
    GROUP BY ALL
), ranked AS (
    SELECT date, d.position,
        (rank() OVER by_adp + count(*) OVER by_adp) / 2 AS adp_rank,
        (rank() OVER by_points + count(*) OVER by_points) / 2 AS points_rank
    FROM drafted d
    JOIN seasons s
        ON s.player = d.player AND s.team IS NOT DISTINCT FROM d.team AND s.position IS NOT DISTINCT FROM d.position
    WHERE points IS NOT NULL
    WINDOW by_adp AS (PARTITION BY date, d.position ORDER BY adp),
        by_points AS (PARTITION BY date, d.position ORDER BY points DESC)
)
SELECT date, position, count(*) AS n_players, avg(abs(adp_rank - points_rank)) AS mean_rank_error,
    nullif(corr(adp_rank, points_rank), 'NaN') AS rank_correlation
FROM ranked
GROUP BY ALL
