SELECT capture_id, source, page_key, page_no, date, CAST(strlen(html) AS INTEGER) AS n_bytes FROM page_captures
