SELECT * EXCLUDE (index, position_rank) FROM ranked_adp
