WITH daily AS (
    SELECT player, date, min(adp) AS adp FROM typed_adp WHERE player IS NOT NULL AND adp IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT player, b.adp AS adp_before, n.adp AS adp_now, round(b.adp - n.adp, 6) AS rise
    FROM daily n JOIN daily b USING (player)
    WHERE n.date = (SELECT max(date) FROM daily)
        AND b.date = (SELECT max(date) FROM daily WHERE date <= (SELECT max(date) FROM daily) - 7)
)
SELECT *, rank() OVER (ORDER BY rise DESC) + (count(*) OVER (PARTITION BY rise) - 1) / 2 AS rise_rank FROM moves
