SELECT a.* EXCLUDE (captured_at, loaded_at) REPLACE (replace(a.player, '.', '') AS player, upper(a.team) AS team),
    r.gsis_id
FROM typed_adp a
LEFT JOIN roster_entries r
    ON r.player IS NOT DISTINCT FROM replace(a.player, '.', '')
    AND r.team IS NOT DISTINCT FROM upper(a.team) AND r.position IS NOT DISTINCT FROM a.position
