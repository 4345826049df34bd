SELECT player, count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT line_id) AS n_lines, coalesce(player IN (SELECT player FROM baseline_raw), false) AS ever_listed
FROM prop_lines ANTI JOIN baseline_raw USING (player, date)
WHERE player IS NOT NULL AND date IN (SELECT date FROM baseline_raw)
GROUP BY player
