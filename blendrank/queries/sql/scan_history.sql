SELECT * FROM build_adp
