SELECT CAST(row_id AS VARCHAR) AS row_id, player, team, position, CAST(date AS VARCHAR) AS date FROM baseline_raw
