"""DuckDB SQL for the financial analysis queries."""

from filingflow.queries.expressions_sql import amount
from filingflow.queries.filings_sql import COMPANY_DIRECTORY
from filingflow.queries.inputs_sql import CURRENT_FILINGS, TYPED_CONTEXTS

_BALANCE_SHEET = (
    "('us-gaap:Assets', 'us-gaap:Liabilities', 'us-gaap:StockholdersEquity')"
)

_AMOUNTS_IN_CONTEXT = f"""
SELECT c.*, pos, elem_name AS concept, lower(unit_ref) AS unit, {amount("elem_text")} AS amount
FROM xbrl_elements e
JOIN ({TYPED_CONTEXTS}) c ON c.filing_id = e.filing_id AND context_id = context_ref
WHERE unit IS NOT NULL AND amount IS NOT NULL
"""

REPORTED_AMOUNTS = f"""
SELECT filing_id, concept, unit, context_end AS period_end,
       if(period_kind = 'instant', 0, context_end - period_date + 1)::INT AS span_days,
       amount, cik, form_type, filed
FROM ({_AMOUNTS_IN_CONTEXT}) JOIN ({CURRENT_FILINGS}) USING (filing_id)
WHERE period_kind IN ('instant', 'duration') AND dim_count = 0
QUALIFY row_number() OVER (
    PARTITION BY filing_id, concept, unit, period_end, span_days ORDER BY pos
) = 1
"""

LATEST_AMOUNTS = f"""
SELECT cik, concept, unit, period_end, span_days, amount, filing_id, filed,
       min(filed) OVER figure AS first_filed
FROM ({REPORTED_AMOUNTS})
WINDOW figure AS (PARTITION BY cik, concept, unit, period_end, span_days)
QUALIFY row_number() OVER (figure ORDER BY filed DESC, filing_id DESC) = 1
"""

RESTATED_AMOUNTS = f"""
SELECT filing_id, concept, unit, period_end, span_days, cik, filed,
       lag(filing_id) OVER figure AS previous_filing_id, lag(amount) OVER figure AS old_amount,
       amount AS new_amount,
       (new_amount - old_amount)::DOUBLE / nullif(abs(old_amount), 0) AS relative_change,
       ends_with(form_type, '/A') AS by_amendment
FROM ({REPORTED_AMOUNTS})
WINDOW figure AS (PARTITION BY cik, concept, unit, period_end, span_days ORDER BY filed, filing_id)
QUALIFY new_amount <> old_amount
"""

POINT_IN_TIME_AMOUNTS = f"""
WITH reports AS (
    SELECT * FROM ({REPORTED_AMOUNTS})
    WHERE unit = 'usd' AND span_days = 0 AND concept IN {_BALANCE_SHEET}
),
quarters AS (
    SELECT cik, concept,
           unnest(generate_series(date_trunc('quarter', min(filed)), max(filed), INTERVAL 3 MONTH))
               AS first_day
    FROM reports GROUP BY cik, concept
),
panel AS (SELECT cik, concept, (first_day + INTERVAL 3 MONTH)::DATE - 1 AS as_of FROM quarters)
SELECT cik, concept, as_of, amount, period_end, filing_id, (as_of - period_end)::INT AS age_days
FROM panel JOIN reports USING (cik, concept)
WHERE filed <= as_of
QUALIFY row_number() OVER (
    PARTITION BY cik, concept, as_of ORDER BY period_end DESC, filed DESC, filing_id DESC
) = 1
"""

SEGMENT_REVENUE_SHARES = f"""
WITH members AS (
    SELECT filing_id, period_date AS period_start, context_end AS period_end,
           dims[1].axis AS axis, dims[1].axis_member AS axis_member, amount
    FROM ({_AMOUNTS_IN_CONTEXT})
    WHERE concept = 'us-gaap:Revenues' AND unit = 'usd' AND period_kind = 'duration'
      AND dim_count = 1 AND axis IS NOT NULL AND axis_member IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY filing_id, period_start, period_end, axis, axis_member ORDER BY pos
    ) = 1
)
SELECT *, amount::DOUBLE / nullif(sum(amount) OVER whole_axis, 0) AS axis_share
FROM members
WINDOW whole_axis AS (PARTITION BY filing_id, period_start, period_end, axis)
"""

ANNUAL_STATEMENT_TABLE = f"""
WITH amounts AS (
    SELECT *, if(span_days BETWEEN 350 AND 380, concept, NULL) AS yearly,
           if(span_days = 0, concept, NULL) AS instant
    FROM ({LATEST_AMOUNTS}) WHERE unit = 'usd'
)
SELECT cik, period_end,
       arg_max(amount, span_days) FILTER (yearly = 'us-gaap:Revenues') AS revenues,
       arg_max(amount, span_days) FILTER (yearly = 'us-gaap:OperatingIncomeLoss')
           AS operating_income,
       arg_max(amount, span_days) FILTER (yearly = 'us-gaap:NetIncomeLoss') AS net_income,
       max(amount) FILTER (instant = 'us-gaap:Assets') AS assets,
       max(amount) FILTER (instant = 'us-gaap:Liabilities') AS liabilities,
       max(amount) FILTER (instant = 'us-gaap:StockholdersEquity') AS equity,
       net_income::DOUBLE / nullif(revenues, 0) AS net_margin,
       liabilities::DOUBLE / nullif(assets, 0) AS debt_ratio
FROM amounts
GROUP BY cik, period_end
HAVING revenues IS NOT NULL OR net_income IS NOT NULL
"""

QUARTERLY_REVENUE_SERIES = f"""
WITH spans AS (
    SELECT cik, period_end, period_end - span_days AS day_before, amount,
           CASE WHEN span_days BETWEEN 80 AND 100 THEN 3
                WHEN span_days BETWEEN 260 AND 285 THEN 9
                WHEN span_days BETWEEN 350 AND 380 THEN 12 END AS months
    FROM ({LATEST_AMOUNTS}) WHERE concept = 'us-gaap:Revenues' AND unit = 'usd'
    QUALIFY row_number() OVER (PARTITION BY cik, period_end, months ORDER BY span_days DESC) = 1
),
reported AS (
    SELECT cik, period_end, amount AS revenue, false AS derived FROM spans WHERE months = 3
),
remainders AS (
    SELECT y.cik, y.period_end, y.amount - n.amount AS revenue, true AS derived
    FROM spans y JOIN spans n USING (cik, day_before)
    WHERE y.months = 12 AND n.months = 9
    QUALIFY row_number() OVER (PARTITION BY y.cik, y.period_end ORDER BY n.period_end DESC) = 1
),
quarters AS (
    SELECT *, period_end - lag(period_end) OVER (PARTITION BY cik ORDER BY period_end)
                  BETWEEN 80 AND 100 AS adjoins
    FROM (FROM reported UNION ALL FROM remainders ANTI JOIN reported USING (cik, period_end))
)
SELECT cik, period_end, revenue, derived,
       CASE WHEN adjoins AND lag(adjoins) OVER series AND lag(adjoins, 2) OVER series
            THEN sum(revenue) OVER (series ROWS 3 PRECEDING) END AS trailing_year
FROM quarters
WINDOW series AS (PARTITION BY cik ORDER BY period_end)
"""

YEARLY_GROWTH = f"""
WITH years AS (
    SELECT cik, period_end, revenues,
           CASE WHEN period_end - lag(period_end) OVER series BETWEEN 350 AND 380
                THEN lag(revenues) OVER series END AS prior_revenues
    FROM ({ANNUAL_STATEMENT_TABLE}) WHERE revenues IS NOT NULL
    WINDOW series AS (PARTITION BY cik ORDER BY period_end)
),
runs AS (
    SELECT *, sum(if(revenues > prior_revenues, 0, 1)) OVER (PARTITION BY cik ORDER BY period_end)
                  AS run
    FROM years
)
SELECT cik, period_end, revenues, prior_revenues,
       (revenues - prior_revenues)::DOUBLE / nullif(abs(prior_revenues), 0) AS growth,
       (row_number() OVER (PARTITION BY cik, run ORDER BY period_end) - 1)::INT AS growth_streak
FROM runs
"""

INDUSTRY_PEER_RANKS = f"""
WITH companies AS (
    SELECT cik, year(period_end)::INT AS report_year, sic, revenues, net_margin
    FROM ({ANNUAL_STATEMENT_TABLE}) JOIN ({COMPANY_DIRECTORY}) USING (cik)
    WHERE revenues > 0 AND sic IS NOT NULL AND is_current
    QUALIFY row_number() OVER (PARTITION BY cik, report_year ORDER BY period_end DESC) = 1
)
SELECT *, count(*) OVER industry AS peers,
       (rank() OVER (industry ORDER BY revenues DESC))::INT AS revenue_rank,
       revenues::DOUBLE / sum(revenues) OVER industry AS revenue_share,
       median(net_margin) OVER industry AS median_margin
FROM companies
WINDOW industry AS (PARTITION BY sic, report_year)
"""

BALANCE_SHEET_CHECK = f"""
SELECT filing_id, unit, period_end,
       max(amount) FILTER (concept = 'us-gaap:Assets') AS assets,
       max(amount) FILTER (concept = 'us-gaap:Liabilities') AS liabilities,
       max(amount) FILTER (concept = 'us-gaap:StockholdersEquity') AS equity,
       assets - liabilities - equity AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete'
            WHEN difference = 0 THEN 'balanced' ELSE 'unbalanced' END AS status
FROM ({REPORTED_AMOUNTS})
WHERE span_days = 0 AND concept IN {_BALANCE_SHEET}
GROUP BY filing_id, unit, period_end
"""

SCALE_ERROR_SUSPECTS = f"""
WITH reports AS (SELECT *, span_days = 0 AS is_instant FROM ({REPORTED_AMOUNTS}) WHERE amount <> 0),
series AS (
    SELECT cik, concept, unit, is_instant,
           list_sort(list(abs(amount)))[(count(*) + 1) // 2] AS typical
    FROM reports GROUP BY cik, concept, unit, is_instant HAVING count(*) >= 5
)
SELECT filing_id, concept, unit, period_end, span_days, cik, amount, typical,
       if(abs(amount) > typical, 'high', 'low') AS direction
FROM reports JOIN series USING (cik, concept, unit, is_instant)
WHERE abs(amount) >= 500 * typical OR 500 * abs(amount) <= typical
"""
