SELECT table_name, max(date) AS latest_date, count(DISTINCT date) AS n_dates,
    max(date) - min(date) + 1 - count(DISTINCT date) AS n_missed_days,
    count(*) AS n_rows, count(*) - count(DISTINCT id) AS n_copies,
    count(*) FILTER (loaded_at > captured_at + INTERVAL 1 HOUR) AS n_late
FROM (
    SELECT 'prop_lines' AS table_name, line_id AS id, date, captured_at, loaded_at FROM prop_lines
    UNION ALL SELECT 'baseline_raw', row_id, date, captured_at, loaded_at FROM baseline_raw
    UNION ALL SELECT 'adp_raw', row_id, date, captured_at, loaded_at FROM adp_raw
    UNION ALL SELECT 'page_captures', capture_id, date, captured_at, loaded_at FROM page_captures
)
GROUP BY table_name
