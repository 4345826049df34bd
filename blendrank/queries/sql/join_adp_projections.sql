SELECT a.* EXCLUDE (captured_at, loaded_at) REPLACE (replace(a.player, '.', '') AS player),
    p.* EXCLUDE (player, team, position, date)
FROM typed_adp a
LEFT JOIN build_projections p
    ON p.date = a.date AND replace(p.player, '.', '') IS NOT DISTINCT FROM replace(a.player, '.', '')
    AND p.team IS NOT DISTINCT FROM a.team AND p.position IS NOT DISTINCT FROM a.position
