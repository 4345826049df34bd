SELECT * EXCLUDE (row_id, page_no, row_no) FROM ranked_adp
