-- Every text in a numeric column that is a number, with its value.
SELECT text, TRY_CAST(regexp_extract(text, '[-+.0-9]+') AS DOUBLE) AS number
FROM (
    SELECT value AS text FROM prop_lines
    UNION SELECT adp FROM adp_raw
    UNION SELECT unnest([pass_tds, pass_yards, ints, rush_yards, rush_tds, receptions, rec_yards, rec_tds])
    FROM baseline_raw
)
WHERE regexp_full_match(text, '[\s\v\x{85}\p{Z}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[\s\v\x{85}\p{Z}]*')
