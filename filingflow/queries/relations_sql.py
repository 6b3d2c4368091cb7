"""DuckDB SQL for the relationships between companies and between filings."""

from filingflow.queries.documents_sql import SHOWN_MARKUP, TAG

COMPANY_FAMILIES = r"""
WITH RECURSIVE held AS (
    SELECT DISTINCT cik,
           trim(regexp_replace(lower(company_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM company_names
),
ties AS (SELECT a.cik, b.cik AS other FROM held a JOIN held b USING (name) WHERE name <> ''),
relatives AS (
    SELECT DISTINCT cik, cik AS relative FROM company_names
    UNION
    SELECT relatives.cik, other FROM relatives JOIN ties ON ties.cik = relative
)
SELECT cik, min(relative) AS family_cik, count(*) AS family_size FROM relatives GROUP BY cik
"""

REFERENCED_DOCUMENT_REACH = rf"""
WITH RECURSIVE links AS (
    SELECT DISTINCT filing_id,
           split_part(regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2], '#', 1)
               AS url
    FROM (SELECT *, unnest(regexp_extract_all(markup, '{TAG}')) AS tag FROM ({SHOWN_MARKUP}))
    WHERE regexp_matches(tag, '(?i)^<a\s') AND url <> ''
),
edges AS (
    SELECT links.filing_id AS source, filing_docs.filing_id AS target
    FROM links JOIN filing_docs USING (url)
),
paths (source, target, depth) USING KEY (source, target) AS (
    SELECT filing_id, filing_id, 0 FROM filing_docs
    UNION ALL
    SELECT DISTINCT paths.source, edges.target, paths.depth + 1
    FROM paths JOIN edges ON edges.source = paths.target
    ANTI JOIN recurring.paths known ON known.source = paths.source AND known.target = edges.target
),
dead AS (
    SELECT filing_id AS source, count(*) AS dead_links
    FROM links ANTI JOIN filing_docs USING (url) GROUP BY filing_id
)
SELECT source AS filing_id, count(*) FILTER (depth = 1) AS direct_refs,
       coalesce(any_value(dead_links), 0) AS dead_links, count(*) - 1 AS reachable,
       max(depth) AS max_depth
FROM paths LEFT JOIN dead USING (source) GROUP BY source
"""
