SELECT row_number() OVER (
        ORDER BY round(vegas_projections_l1, 6) DESC, round(espn_projections_l1, 6) DESC, player, team, position
    ) AS place, *
FROM projections_board
QUALIFY place BETWEEN 11 AND 20
