SELECT *
FROM player_summary
QUALIFY row_number() OVER (
    PARTITION BY gsis_id
    ORDER BY date, index,
        pass_tds_espn NULLS FIRST, pass_yards_espn NULLS FIRST, ints_espn NULLS FIRST, rush_yards_espn NULLS FIRST,
        rush_tds_espn NULLS FIRST, receptions_espn NULLS FIRST, rec_yards_espn NULLS FIRST, rec_tds_espn NULLS FIRST,
        pass_tds_dk NULLS FIRST, pass_yards_dk NULLS FIRST, ints_dk NULLS FIRST, rec_tds_dk NULLS FIRST,
        rec_yards_dk NULLS FIRST, receptions_dk NULLS FIRST, rush_tds_dk NULLS FIRST, rush_yards_dk NULLS FIRST
) = 1
