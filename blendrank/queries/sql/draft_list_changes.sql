WITH steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous
    FROM (SELECT DISTINCT date FROM adp_raw)
    QUALIFY previous IS NOT NULL
), listed AS (
    SELECT date, player, min(upper(team)) AS team FROM adp_raw WHERE player IS NOT NULL GROUP BY ALL
)
SELECT date, player,
    CASE
        WHEN o.player IS NULL THEN 'entered' WHEN n.player IS NULL THEN 'left' WHEN o.team <> n.team THEN 'team_changed'
    END AS change,
    o.team AS old_team, n.team AS new_team
FROM (SELECT date, player, team FROM listed JOIN steps USING (date)) n
FULL JOIN (SELECT s.date, player, team FROM listed l JOIN steps s ON s.previous = l.date) o USING (date, player)
WHERE change IS NOT NULL
