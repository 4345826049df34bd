SELECT * EXCLUDE (index, overall_rank) FROM ranked_adp
