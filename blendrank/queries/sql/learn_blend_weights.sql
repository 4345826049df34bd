WITH pairs AS (
    SELECT
        unnest(['pass_tds', 'pass_yards', 'ints', 'rush_yards',
            'rush_tds', 'receptions', 'rec_yards', 'rec_tds']) AS stat,
        unnest([pass_tds, pass_yards, ints, rush_yards, rush_tds, receptions, rec_yards, rec_tds]) AS y,
        unnest([pass_tds_espn, pass_yards_espn, ints_espn, rush_yards_espn,
            rush_tds_espn, receptions_espn, rec_yards_espn, rec_tds_espn]) AS b,
        unnest([pass_tds_dk, pass_yards_dk, ints_dk, rush_yards_dk,
            rush_tds_dk, receptions_dk, rec_yards_dk, rec_tds_dk]) AS d
    FROM season_results r
    JOIN latest_projections p
        ON p.player = r.player AND p.team IS NOT DISTINCT FROM r.team AND p.position IS NOT DISTINCT FROM r.position
), examples AS (
    SELECT *, greatest(0, least(1, sum((y - b) * (d - b)) OVER per_stat / sum((d - b) * (d - b)) OVER per_stat)) AS w
    FROM pairs
    WHERE y IS NOT NULL AND d <> b
    WINDOW per_stat AS (PARTITION BY stat)
)
SELECT stat, count(*) AS n_examples, max(w) AS line_weight, sqrt(avg(pow(b - y, 2))) AS rmse_baseline,
    sqrt(avg(pow(d - y, 2))) AS rmse_line, sqrt(avg(pow(w * d + (1 - w) * b - y, 2))) AS rmse_mixed
FROM examples
GROUP BY stat
