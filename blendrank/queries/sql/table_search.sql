SELECT *
FROM projections_board
WHERE concat_ws(' ', player, team, position) ILIKE '%jr.%' AND concat_ws(' ', player, team, position) ILIKE '%wr%'
