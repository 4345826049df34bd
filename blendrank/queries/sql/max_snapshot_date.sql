SELECT 'prop_lines' AS table_name, max(date) AS latest_date FROM prop_lines
UNION ALL SELECT 'baseline_raw', max(date) FROM baseline_raw
UNION ALL SELECT 'adp_raw', max(date) FROM adp_raw
