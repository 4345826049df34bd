SELECT row_id, page_no, row_no,
    row_number() OVER (PARTITION BY date ORDER BY page_no, row_no, row_id) - 1 AS index,
    player, team, position, adp, date,
    CASE WHEN adp IS NOT NULL AND position IS NOT NULL THEN
        rank() OVER (PARTITION BY date, position ORDER BY adp)
            + (count(*) OVER (PARTITION BY date, position, adp) - 1) / 2
    END AS position_rank,
    CASE WHEN adp IS NOT NULL THEN
        rank() OVER (PARTITION BY date ORDER BY adp) + (count(*) OVER (PARTITION BY date, adp) - 1) / 2
    END AS overall_rank
FROM typed_adp
