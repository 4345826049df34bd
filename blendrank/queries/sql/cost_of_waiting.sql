WITH best AS (
    SELECT * FROM best_available_by_pick WHERE choice = 1
), turns AS (
    SELECT pick, lead(pick) OVER (PARTITION BY seat ORDER BY pick) AS next_pick
    FROM (
        SELECT CAST(n + 1 AS INTEGER) AS pick, CASE WHEN n // 12 % 2 = 0 THEN n % 12 ELSE 11 - n % 12 END AS seat
        FROM range(150) picks(n)
    )
)
SELECT t.pick, t.next_pick, b.position, b.player, b.points_l1,
    n.player AS next_player, n.points_l1 AS next_points_l1, round(b.points_l1 - n.points_l1, 6) AS cost
FROM turns t
JOIN best b ON b.pick = t.pick
LEFT JOIN best n ON n.pick = t.next_pick AND n.position = b.position
WHERE t.next_pick IS NOT NULL
