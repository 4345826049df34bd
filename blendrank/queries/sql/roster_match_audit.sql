WITH counted AS (
    SELECT a.*, count(r.present) AS n_entries, count(DISTINCT gsis_id) AS n_ids
    FROM (SELECT DISTINCT replace(player, '.', '') AS player, upper(team) AS team, position FROM adp_raw) a
    LEFT JOIN (SELECT *, true AS present FROM roster_entries) r
        ON r.player IS NOT DISTINCT FROM a.player
        AND r.team IS NOT DISTINCT FROM a.team AND r.position IS NOT DISTINCT FROM a.position
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN n_ids = 1 THEN 'matched'
        WHEN n_ids > 1 THEN 'ambiguous'
        WHEN n_entries > 0 THEN 'no_id'
        WHEN EXISTS (SELECT 1 FROM roster_entries r WHERE r.player IS NOT DISTINCT FROM c.player) THEN 'name_only'
        ELSE 'unknown'
    END AS status
FROM counted c
