SELECT * FROM latest_projections
