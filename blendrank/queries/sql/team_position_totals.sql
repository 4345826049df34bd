SELECT ['team_position', 'team', 'position', 'all'][grouping(team, position) + 1] AS level, team, position,
    count(*) AS n_players, count(*) FILTER (blended) AS n_blended,
    sum(points_l1) AS total_l1, sum(points_l2) AS total_l2, min(adp) AS best_adp
FROM (SELECT * REPLACE (upper(team) AS team) FROM draft_sheet)
GROUP BY CUBE (team, position)
HAVING count(*) > 0
