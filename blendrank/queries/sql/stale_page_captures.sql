SELECT DISTINCT capture_id, source, date, page_key, page_no, first(capture_id) OVER same_html AS original_id
FROM page_captures
WHERE html IS NOT NULL
WINDOW same_html AS (PARTITION BY source, date, html ORDER BY captured_at, capture_id)
QUALIFY page_key <> first(page_key) OVER same_html OR page_no <> first(page_no) OVER same_html
