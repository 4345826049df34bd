"""Reference DuckDB SQL for some of the queries in :mod:`blendrank.llm.queries`. The tests compare their results."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

URL_VERDICTS_SQL = r"""
WITH rules (domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
    CASE
        WHEN rules.verdict IS NOT NULL THEN rules.verdict
        WHEN regexp_matches(
            host, '(^|[-.])(adult|porn|xxx|escort|casino|poker|bets|betting|pills|viagra|spam|ads|adserver)([-.:]|$)'
        ) THEN 'block'
        WHEN regexp_matches(
            url_decode(path), '(?i)/(wp-login\.php|login|signin|cart|checkout|[^/]*\.(exe|zip|apk))/*$'
        ) THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
