"""DuckDB SQL for the derived tables shared by the queries."""

from filingflow.queries.expressions_sql import date, trim_whitespace


def _header_text(pattern: str) -> str:
    first_match = (
        f"first(elem_text ORDER BY pos) FILTER (elem_name ILIKE '%{pattern}%')"
    )
    return f"nullif({trim_whitespace(first_match)}, '')"


CURRENT_FILINGS = f"""
SELECT filing_id, cik, company_name, form_type, {date("filing_date", "%m/%d/%Y")} AS filed,
       {date("period_text", "%Y%m%d")} AS period, sic
FROM listings
WHERE cik IS NOT NULL AND company_name IS NOT NULL AND form_type IS NOT NULL AND filed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY received_at DESC, listing_id DESC) = 1
"""

FILING_HEADERS = f"""
SELECT filing_id, doc_type, company_name, symbol,
       CASE WHEN lower(flag) IN ('true', '1') THEN true
            WHEN lower(flag) IN ('false', '0') THEN false END AS amendment_flag,
       CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}') THEN year_text::INT END AS fiscal_year,
       {date("end_text")} AS period_end
FROM (
    SELECT filing_id,
           {_header_text("dei:DocumentType")} AS doc_type,
           {_header_text("dei:EntityRegistrantName")} AS company_name,
           {_header_text("dei:TradingSymbol")} AS symbol,
           {_header_text("dei:AmendmentFlag")} AS flag,
           {_header_text("dei:DocumentFiscalYearFocus")} AS year_text,
           {_header_text("DocumentPeriodEndDat")} AS end_text
    FROM xbrl_elements GROUP BY filing_id
)
"""

TYPED_CONTEXTS = f"""
SELECT filing_id, context_id,
       CASE WHEN instant IS NOT NULL THEN 'instant'
            WHEN first_day <= last_day THEN 'duration' ELSE 'other' END AS period_kind,
       coalesce(instant, first_day) AS period_date, coalesce(instant, last_day) AS context_end,
       coalesce(len(dims), 0)::INT AS dim_count, dims
FROM (
    SELECT *, {date("instant_text")} AS instant, {date("start_text")} AS first_day,
           {date("end_text")} AS last_day
    FROM xbrl_contexts WHERE context_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filing_id, context_id ORDER BY pos) = 1
)
"""

DISTINCT_FACTS = "SELECT DISTINCT * FROM xbrl_elements WHERE context_ref IS NOT NULL"
