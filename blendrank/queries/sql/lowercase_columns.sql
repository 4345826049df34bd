SELECT player, date,
    max(line) FILTER (stat = 'pass_tds') AS pass_tds,
    max(line) FILTER (stat = 'pass_yards') AS pass_yards,
    max(line) FILTER (stat = 'ints') AS ints,
    max(line) FILTER (stat = 'rush_yards') AS rush_yards,
    max(line) FILTER (stat = 'rush_tds') AS rush_tds,
    max(line) FILTER (stat = 'receptions') AS receptions,
    max(line) FILTER (stat = 'rec_yards') AS rec_yards,
    max(line) FILTER (stat = 'rec_tds') AS rec_tds
FROM line_cells
GROUP BY ALL
