SELECT a.* REPLACE (replace(a.player, '.', '') AS player, upper(a.team) AS team),
    p.* EXCLUDE (player, team, position, date), r.gsis_id
FROM build_adp a
LEFT JOIN build_projections p
    ON p.date = a.date AND replace(p.player, '.', '') IS NOT DISTINCT FROM replace(a.player, '.', '')
    AND p.team IS NOT DISTINCT FROM a.team AND p.position IS NOT DISTINCT FROM a.position
LEFT JOIN roster_entries r
    ON r.player IS NOT DISTINCT FROM replace(a.player, '.', '')
    AND r.team IS NOT DISTINCT FROM upper(a.team) AND r.position IS NOT DISTINCT FROM a.position
