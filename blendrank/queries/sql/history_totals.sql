-- What the collection run reports, once its pages are tables of extracted rows.
SELECT 'projections' AS history, date, count(*) AS n_rows, count(DISTINCT player) AS n_players,
    sum(espn_projections_l1) AS total, sum(vegas_projections_l1) AS blended_total
FROM build_projections
GROUP BY date
UNION ALL
SELECT 'adp', date, count(*), count(DISTINCT player), sum(adp), NULL FROM build_adp GROUP BY date
