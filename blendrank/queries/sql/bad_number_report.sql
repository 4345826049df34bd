WITH cells AS (
    SELECT 'prop_lines' AS table_name, 'value' AS column_name, value AS bad_text, date FROM prop_lines
    UNION ALL SELECT 'adp_raw', 'adp', adp, date FROM adp_raw
    UNION ALL SELECT 'baseline_raw', stat, text, date
    FROM baseline_raw UNPIVOT (
        text FOR stat IN (pass_tds, pass_yards, ints, rush_yards, rush_tds, receptions, rec_yards, rec_tds)
    )
)
SELECT table_name, column_name, bad_text, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM cells ANTI JOIN numbers ON text = bad_text
WHERE bad_text IS NOT NULL
GROUP BY ALL
