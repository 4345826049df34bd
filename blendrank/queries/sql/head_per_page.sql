SELECT * EXCLUDE (captured_at, loaded_at) FROM adp_raw WHERE page_no BETWEEN 1 AND 3 AND row_no BETWEEN 0 AND 49
