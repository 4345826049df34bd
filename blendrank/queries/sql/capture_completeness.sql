WITH feeds AS (
    SELECT 'lines' AS source,
        unnest(['Pass_TDs', 'Pass_Yards', 'Ints', 'Rush_Yards',
            'Rush_TDs', 'Receptions', 'Rec_Yards', 'Rec_TDs']) AS feed
    UNION ALL VALUES ('adp', 'adp'), ('baseline', 'baseline')
), saved AS (
    SELECT d.date, f.feed, count(DISTINCT capture_id) AS n_captures,
        coalesce(list(DISTINCT page_no) FILTER (html IS NOT NULL AND page_no >= 1), []) AS page_nos,
        greatest(max(max(page_no)) OVER (PARTITION BY f.feed), 1) AS n_expected
    FROM (SELECT DISTINCT date FROM page_captures) d
    CROSS JOIN feeds f
    LEFT JOIN page_captures c ON c.date = d.date AND c.source = f.source AND (f.source <> 'lines' OR page_key = f.feed)
    GROUP BY d.date, f.feed
)
SELECT date, feed, n_captures, len(page_nos) AS n_pages, n_expected - len(page_nos) AS n_missing,
    CASE WHEN n_expected > len(page_nos) THEN
        CAST(list_min([n FOR n IN range(1, len(page_nos) + 2) IF NOT list_contains(page_nos, n)]) AS INTEGER)
    END AS first_missing
FROM saved
