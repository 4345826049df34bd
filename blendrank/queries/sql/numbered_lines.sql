SELECT l.*, n.number AS line
FROM prop_lines l LEFT JOIN numbers n ON n.text = l.value
