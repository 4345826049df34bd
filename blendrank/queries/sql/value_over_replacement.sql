WITH placed AS (
    SELECT league_id, player, team, position, points,
        row_number() OVER (PARTITION BY league_id, position ORDER BY points DESC) AS place,
        greatest(0, CAST(teams AS BIGINT) * CASE position
            WHEN 'QB' THEN qb_slots WHEN 'RB' THEN rb_slots WHEN 'WR' THEN wr_slots ELSE te_slots END) AS n_started
    FROM score_all_leagues JOIN league_rules USING (league_id)
    WHERE position IN ('QB', 'RB', 'WR', 'TE')
), compared AS (
    SELECT league_id, player, team, position, points,
        coalesce(max(if(place = n_started + 1, points, NULL)) OVER pool, min(points) OVER pool) AS replacement_points
    FROM placed
    WINDOW pool AS (PARTITION BY league_id, position)
)
SELECT *,
    rank() OVER (PARTITION BY league_id ORDER BY surplus DESC)
        + (count(*) OVER (PARTITION BY league_id, surplus) - 1) / 2 AS surplus_rank
FROM (SELECT *, round(points - replacement_points, 6) AS surplus FROM compared)
