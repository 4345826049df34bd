WITH scores AS (
    SELECT replace(player, '.', '') AS name, date, max(vegas_projections_l1) AS value
    FROM build_projections
    GROUP BY ALL
), positions AS (
    SELECT replace(player, '.', '') AS name, date, min(adp) AS value FROM typed_adp GROUP BY ALL
), score_changes AS (
    SELECT a.name, a.date, round(a.value - b.value, 6) AS x
    FROM scores a JOIN scores b ON b.name = a.name AND b.date = a.date - 1
), adp_changes AS (
    SELECT a.name, a.date, round(a.value - b.value, 6) AS y
    FROM positions a JOIN positions b ON b.name = a.name AND b.date = a.date - 1
), pairs AS (
    SELECT a.date - s.date AS lag, x, y
    FROM score_changes s JOIN adp_changes a ON a.name = s.name AND a.date BETWEEN s.date AND s.date + 3
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT lag_days, count(x) AS n_pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (VALUES (0), (1), (2), (3)) lags (lag_days) LEFT JOIN pairs ON lag = lag_days
GROUP BY lag_days
