WITH a AS (
    SELECT replace(player, '.', '') AS player, team, position, date, count(*) AS n_adp FROM typed_adp GROUP BY ALL
), p AS (
    SELECT replace(player, '.', '') AS player, team, position, date, count(*) AS n FROM build_projections GROUP BY ALL
), r AS (
    SELECT player, team, position, count(*) AS n FROM roster_entries GROUP BY ALL
)
SELECT a.*, coalesce(p.n, 0) AS n_projections, coalesce(r.n, 0) AS n_roster,
    n_adp * coalesce(p.n, 1) * coalesce(r.n, 1) AS n_summary
FROM a
LEFT JOIN p ON p.date = a.date AND p.player IS NOT DISTINCT FROM a.player
    AND p.team IS NOT DISTINCT FROM a.team AND p.position IS NOT DISTINCT FROM a.position
LEFT JOIN r ON r.player IS NOT DISTINCT FROM a.player
    AND r.team IS NOT DISTINCT FROM upper(a.team) AND r.position IS NOT DISTINCT FROM a.position
WHERE n_summary > 1
