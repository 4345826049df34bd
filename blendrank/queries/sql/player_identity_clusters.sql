WITH RECURSIVE names AS (
    SELECT name, regexp_replace(lower(name), '[-.''’\s\v\x{85}\p{Z}]', '', 'g') AS key
    FROM (
        SELECT player AS name FROM prop_lines UNION SELECT player FROM baseline_raw
        UNION SELECT player FROM adp_raw UNION SELECT display_name FROM players
    )
    WHERE name IS NOT NULL
), links AS (
    SELECT a.name, b.name AS other FROM names a JOIN names b USING (key) WHERE key <> ''
    UNION SELECT a.display_name, b.display_name FROM players a JOIN players b USING (gsis_id)
), reached AS (
    SELECT name, name AS other FROM names
    UNION SELECT r.name, l.other FROM reached r JOIN links l ON l.name = r.other
)
SELECT name, min(other) AS cluster_name, count(other) AS n_names FROM reached GROUP BY name
