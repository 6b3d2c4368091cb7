"""DuckDB SQL for the company search and filing lookup queries."""

from filingflow.queries.documents_sql import HTML_DOCUMENT_TEXT
from filingflow.queries.filings_sql import COMPANY_DIRECTORY
from filingflow.queries.inputs_sql import CURRENT_FILINGS


def _name_matches(names_table: str) -> str:
    return rf"""
    SELECT DISTINCT search_id, cik, company_name
    FROM (
        SELECT search_id, regexp_extract_all(lower(search_text), '[^ \t\r\n]+') AS terms
        FROM searches WHERE search_kind = 'name'
    )
    JOIN {names_table}
      ON list_bool_and(list_transform(terms, lambda term: contains(lower(company_name), term)))
    """


COMPANY_NAME_SEARCH = _name_matches("company_names")

COMPANY_FILINGS_BY_FORM = f"""
SELECT * EXCLUDE (sic) FROM ({CURRENT_FILINGS}) f
WHERE EXISTS (
    FROM lookups l WHERE l.cik = f.cik AND starts_with(f.form_type, coalesce(l.form_type, '10-K'))
)
"""

BROWSE_COMPANY_FILINGS = f"""
SELECT lookup_id,
       (row_number() OVER (PARTITION BY lookup_id ORDER BY filed DESC, filing_id DESC))::INT
           AS place,
       filing_id, cik, f.company_name, f.form_type, filed
FROM lookups l JOIN ({CURRENT_FILINGS}) f USING (cik)
WHERE starts_with(f.form_type, coalesce(l.form_type, '10-K'))
  AND (date_to IS NULL OR filed <= date_to)
  AND CASE WHEN f.form_type IN ('3', '4', '5', '3/A', '4/A', '5/A')
           THEN owner_mode IN ('only', 'include')
           ELSE owner_mode IS DISTINCT FROM 'only' END
QUALIFY place <= coalesce(max_count, 10)
"""

ANNUAL_REPORT_LOOKUP = f"""
WITH reports AS (
    SELECT *,
           (row_number() OVER (PARTITION BY cik ORDER BY filed DESC, filing_id DESC))::INT AS place
    FROM ({CURRENT_FILINGS})
    WHERE starts_with(form_type, '10-K') AND cik IN (SELECT cik FROM lookups)
)
SELECT cik, place, filing_id, form_type, filed, url, root_tag, title,
       length(visible_text)::INT AS text_length
FROM reports JOIN filing_docs USING (filing_id) JOIN ({HTML_DOCUMENT_TEXT}) USING (filing_id)
WHERE place <= 100 AND html IS NOT NULL
"""

SEARCH_TO_LATEST_REPORT = f"""
WITH directory AS ({COMPANY_DIRECTORY}),
reports AS (
    SELECT cik, filing_id, filed FROM ({CURRENT_FILINGS}) WHERE starts_with(form_type, '10-K')
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY filed DESC, filing_id DESC) = 1
)
SELECT search_id, cik, company_name, filing_id, filed, title,
       length(visible_text)::INT AS text_length
FROM (SELECT DISTINCT search_id, cik FROM ({_name_matches("directory")}))
JOIN (FROM directory WHERE is_current) USING (cik)
LEFT JOIN reports USING (cik)
LEFT JOIN ({HTML_DOCUMENT_TEXT}) USING (filing_id)
"""
