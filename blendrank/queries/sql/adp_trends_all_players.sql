WITH daily AS (
    SELECT replace(player, '.', '') AS player, date,
        min(adp) AS adp, min(overall_rank) AS overall_rank, min(position_rank) AS position_rank
    FROM build_adp
    WHERE player IS NOT NULL AND adp IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(adp - lag(adp) OVER (PARTITION BY player ORDER BY date), 6) AS adp_change,
    avg(adp) OVER (PARTITION BY player ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) AS adp_mean_7d
FROM daily
