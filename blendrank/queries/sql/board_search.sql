SELECT search_text, b.*
FROM adp_board b, (VALUES ('quor QB'), ('j. wr'), ('AN')) s (search_text)
WHERE list_bool_and([
    coalesce(contains(lower(player), word) OR contains(lower(team), word) OR contains(lower(position), word), false)
    FOR word IN string_split(lower(search_text), ' ')
])
