"""DuckDB SQL for the rows each model scores, limited to their deterministic columns."""

from filingflow.queries.filings_sql import AMENDMENT_LINKS
from filingflow.queries.financials_sql import (
    ANNUAL_STATEMENT_TABLE,
    QUARTERLY_REVENUE_SERIES,
)
from filingflow.queries.inputs_sql import CURRENT_FILINGS

INDUSTRY_LABELS = f"""
SELECT filing_id,
       CASE WHEN sic IS NULL THEN 'unlabelled' WHEN year(filed) < 2018 THEN 'train' ELSE 'test' END
           AS data_split,
       left(sic, 2) AS industry
FROM ({CURRENT_FILINGS})
WHERE filing_id IN (SELECT filing_id FROM xbrl_elements WHERE elem_name ILIKE 'us-gaap:%')
"""

AMENDMENT_LABELS = f"""
SELECT filing_id, if(year(filed) < 2018, 'train', 'test') AS data_split,
       EXISTS (FROM ({AMENDMENT_LINKS}) WHERE original_id = reports.filing_id) AS amended
FROM ({CURRENT_FILINGS}) reports WHERE form_type IN ('10-K', '10-Q')
"""

FILER_RANKS = f"""
WITH last_statements AS (
    SELECT * FROM ({ANNUAL_STATEMENT_TABLE})
    WHERE assets > 0 AND revenues IS NOT NULL AND liabilities IS NOT NULL
    QUALIFY period_end = max(period_end) OVER (PARTITION BY cik)
)
SELECT cik, (rank() OVER (ORDER BY assets) - 1) / count(*) OVER () AS size_rank,
       (rank() OVER (ORDER BY revenues::DOUBLE / assets) - 1) / count(*) OVER () AS turnover_rank,
       (rank() OVER (ORDER BY debt_ratio) - 1) / count(*) OVER () AS debt_rank
FROM last_statements
"""

FORECASTABLE_QUARTERS = f"""
SELECT cik, period_end, if(year(period_end) < 2018, 'train', 'test') AS data_split, revenue,
       lag(revenue, 4) OVER series AS year_ago
FROM (
    SELECT *, period_end - lag(period_end) OVER (PARTITION BY cik ORDER BY period_end) AS step
    FROM ({QUARTERLY_REVENUE_SERIES})
)
WINDOW series AS (PARTITION BY cik ORDER BY period_end)
QUALIFY count(*) FILTER (step BETWEEN 80 AND 100) OVER (series ROWS 4 PRECEDING) = 5
    AND min(revenue) OVER (series ROWS 5 PRECEDING) > 0
"""
