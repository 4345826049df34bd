WITH published AS (
    SELECT 'projections_board' AS table_name, player, date FROM latest_projections
    UNION ALL SELECT 'adp_board', player, date FROM typed_adp WHERE date = (SELECT max(date) FROM typed_adp)
    UNION ALL SELECT 'player_summary', player, date FROM player_summary
    UNION ALL SELECT 'player_directory', player, date FROM player_directory
)
SELECT table_name, count(date) AS n_rows, count(DISTINCT player) AS n_players,
    min(date) AS first_date, max(date) AS last_date
FROM (VALUES ('projections_board'), ('adp_board'), ('player_summary'), ('player_directory')) t (table_name)
LEFT JOIN published USING (table_name)
GROUP BY table_name
