SELECT * EXCLUDE (position_rank, overall_rank) FROM ranked_adp
