-- All baseline rows with null for non-numbers; a row is usable if that loses no stat.
WITH cells AS (
    SELECT DISTINCT row_id, stat, text
    FROM baseline_raw UNPIVOT (
        text FOR stat IN (pass_tds, pass_yards, ints, rush_yards, rush_tds, receptions, rec_yards, rec_tds)
    )
), figures AS (
    SELECT row_id, count(*) = count(number) AS usable,
        max(number) FILTER (stat = 'pass_tds') AS pass_tds,
        max(number) FILTER (stat = 'pass_yards') AS pass_yards,
        max(number) FILTER (stat = 'ints') AS ints,
        max(number) FILTER (stat = 'rush_yards') AS rush_yards,
        max(number) FILTER (stat = 'rush_tds') AS rush_tds,
        max(number) FILTER (stat = 'receptions') AS receptions,
        max(number) FILTER (stat = 'rec_yards') AS rec_yards,
        max(number) FILTER (stat = 'rec_tds') AS rec_tds
    FROM cells LEFT JOIN numbers USING (text)
    GROUP BY row_id
)
SELECT b.row_id, player, team, position, date, captured_at, coalesce(usable, true) AS usable,
    f.* EXCLUDE (row_id, usable)
FROM baseline_raw b LEFT JOIN figures f ON f.row_id = b.row_id
