SELECT line_id, player, stat, value, date FROM prop_lines WHERE date = (SELECT max(date) FROM prop_lines)
