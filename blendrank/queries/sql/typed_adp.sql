SELECT a.* REPLACE (n.number AS adp)
FROM adp_raw a LEFT JOIN numbers n ON n.text = a.adp
WHERE a.adp IS NULL OR n.number IS NOT NULL
