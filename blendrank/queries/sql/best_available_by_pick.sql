SELECT CAST(pick AS INTEGER) AS pick, position,
    CAST(
        row_number() OVER (PARTITION BY pick, position ORDER BY points_l1 DESC, adp, player, team) AS INTEGER
    ) AS choice,
    player, team, points_l1, adp
FROM draft_sheet JOIN range(1, 151) picks (pick) ON adp >= pick
WHERE position IS NOT NULL
QUALIFY choice <= 3
