SELECT * FROM build_projections WHERE date = (SELECT max(date) FROM build_projections)
