"""DuckDB SQL for the queries on current filings."""

from filingflow.queries.expressions_sql import trim_whitespace
from filingflow.queries.inputs_sql import CURRENT_FILINGS, FILING_HEADERS

COMPANY_DIRECTORY = f"""
WITH filings AS ({CURRENT_FILINGS}),
companies AS (
    SELECT cik,
           first(company_name ORDER BY filed DESC, filing_id DESC) AS current_name,
           any_value(sic ORDER BY filed DESC, filing_id DESC) AS sic
    FROM filings GROUP BY cik
)
SELECT cik, company_name, count(*) AS filings, min(filed) AS first_filed, max(filed) AS last_filed,
       company_name = current_name AS is_current, companies.sic
FROM filings JOIN companies USING (cik)
GROUP BY cik, company_name, current_name, companies.sic
"""

COMPANY_NAME_HISTORY = f"""
WITH named AS (SELECT *, lower({trim_whitespace("company_name")}) AS name FROM ({CURRENT_FILINGS})),
starts AS (
    SELECT *, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY cik) AS places
    FROM named
    WINDOW in_time AS (PARTITION BY cik ORDER BY filed, filing_id)
    QUALIFY name IS DISTINCT FROM lag(name) OVER in_time
)
SELECT cik, (row_number() OVER runs)::INT AS version_no, company_name, filed AS valid_from,
       lead(filed) OVER runs AS valid_to,
       coalesce(lead(place) OVER runs, places + 1) - place AS filings
FROM starts
WINDOW runs AS (PARTITION BY cik ORDER BY place)
"""

TICKER_HISTORY = f"""
WITH used AS (
    SELECT upper(symbol) AS symbol, cik, filed,
           row_number() OVER (PARTITION BY cik ORDER BY filed DESC, filing_id DESC) AS in_company,
           row_number() OVER (
               PARTITION BY upper(symbol) ORDER BY filed DESC, filing_id DESC
           ) AS in_symbol
    FROM ({CURRENT_FILINGS}) JOIN ({FILING_HEADERS}) USING (filing_id)
    WHERE symbol IS NOT NULL
)
SELECT symbol, cik, count(*) AS filings, min(filed) AS first_filed, max(filed) AS last_filed,
       min(in_company) = 1 AS latest_for_company, min(in_symbol) = 1 AS latest_for_symbol
FROM used GROUP BY symbol, cik
"""

AMENDMENT_LINKS = f"""
WITH filings AS ({CURRENT_FILINGS}),
links AS (
    SELECT a.filing_id, a.cik, a.form_type, a.filed, o.filing_id AS original_id,
           (a.filed - o.filed)::INT AS days_after
    FROM filings a
    LEFT JOIN filings o
      ON o.cik = a.cik AND o.period = a.period AND o.form_type || '/A' = a.form_type
     AND o.filed <= a.filed
    WHERE ends_with(a.form_type, '/A')
    QUALIFY row_number() OVER (PARTITION BY a.filing_id ORDER BY o.filed DESC, o.filing_id DESC) = 1
)
SELECT *, CASE WHEN original_id IS NOT NULL
               THEN row_number() OVER (PARTITION BY original_id ORDER BY filed, filing_id)
          END::INT AS amendment_no
FROM links
"""

LISTING_CORRECTIONS = " UNION ALL ".join(
    f"""
SELECT listing_id, '{column}' AS field_name, filing_id, received_at,
       lag({column}) OVER arrival AS old_text, {column} AS new_text
FROM listings
WINDOW arrival AS (PARTITION BY filing_id ORDER BY received_at, listing_id)
QUALIFY row_number() OVER arrival > 1 AND old_text IS DISTINCT FROM new_text
"""
    for column in (
        "cik",
        "company_name",
        "form_type",
        "filing_date",
        "period_text",
        "sic",
    )
)

FILING_VOLUME_ROLLUP = f"""
SELECT CASE grouping(filing_year, filing_month, form_type)
           WHEN 0 THEN 'form' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
       END AS grain,
       filing_year, filing_month, form_type, count(*) AS filings,
       count(DISTINCT cik) AS companies,
       count(*) FILTER (ends_with(form_type, '/A')) AS amendments
FROM (
    SELECT *, year(filed)::INT AS filing_year, month(filed)::INT AS filing_month
    FROM ({CURRENT_FILINGS})
)
GROUP BY ROLLUP (filing_year, filing_month, form_type)
HAVING count(*) > 0
"""

FILING_LAG_STATISTICS = f"""
SELECT year(filed)::INT AS filing_year, form_type, count(*) AS filings, avg(days) AS mean_lag,
       list_sort(list(days))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_lag,
       max(days) AS max_lag
FROM (SELECT *, (filed - period)::INT AS days FROM ({CURRENT_FILINGS}) WHERE period IS NOT NULL)
GROUP BY filing_year, form_type
"""

REPORTING_GAPS = f"""
WITH periods AS (
    SELECT DISTINCT cik, period FROM ({CURRENT_FILINGS})
    WHERE period IS NOT NULL AND left(form_type, 4) IN ('10-K', '10-Q')
),
steps AS (
    SELECT cik, period AS period_before,
           lead(period) OVER (PARTITION BY cik ORDER BY period) AS period_after
    FROM periods
)
SELECT *, (period_after - period_before)::INT AS gap_days,
       greatest(round(gap_days / 91) - 1, 1)::INT AS missed_reports
FROM steps WHERE gap_days > 120
"""
