"""DuckDB SQL for the concept queries, including exact baselines for the approximate ones."""

from filingflow.queries.expressions_sql import is_custom, is_number
from filingflow.queries.financials_sql import REPORTED_AMOUNTS
from filingflow.queries.inputs_sql import CURRENT_FILINGS, DISTINCT_FACTS

_CUSTOM_FACTS = f"""
SELECT *, lower(regexp_replace(elem_name, '^[^:]*:', '')) AS local_name
FROM ({DISTINCT_FACTS}) WHERE {is_custom("elem_name")}
"""

CONCEPT_DICTIONARY = f"""
WITH facts AS (SELECT *, lower(elem_name) AS concept FROM ({DISTINCT_FACTS})),
units AS (
    SELECT concept, lower(unit_ref) AS usual_unit FROM facts WHERE unit_ref IS NOT NULL
    GROUP BY concept, usual_unit
    QUALIFY row_number() OVER (PARTITION BY concept ORDER BY count(*) DESC, usual_unit) = 1
)
SELECT concept, {is_custom("concept")} AS is_custom, count(*) AS facts,
       count(DISTINCT filing_id) AS filings, count(DISTINCT cik) AS companies,
       count(*) FILTER ({is_number("elem_text")}) AS numeric_facts, usual_unit
FROM facts LEFT JOIN units USING (concept)
GROUP BY concept, usual_unit
"""

CUSTOM_FACT_SHARE = f"""
SELECT cik, count(DISTINCT filing_id) AS filings, count(*) AS facts,
       count(*) FILTER (is_own) AS custom_facts,
       count(DISTINCT lower(elem_name)) FILTER (is_own) AS custom_concepts,
       custom_facts / facts AS custom_share
FROM (SELECT *, {is_custom("elem_name")} AS is_own FROM ({DISTINCT_FACTS}))
GROUP BY cik
"""

CUSTOM_CONCEPT_CHURN = f"""
WITH used AS (
    SELECT filing_id, list(DISTINCT local_name) AS used FROM ({_CUSTOM_FACTS}) GROUP BY filing_id
),
pairs AS (
    SELECT filing_id, cik, lag(filing_id) OVER reports AS previous_filing_id,
           coalesce(used, []) AS new_names, coalesce(lag(used) OVER reports, []) AS old_names
    FROM ({CURRENT_FILINGS}) LEFT JOIN used USING (filing_id)
    WHERE form_type = '10-K' AND filing_id IN (SELECT filing_id FROM xbrl_elements)
    WINDOW reports AS (PARTITION BY cik ORDER BY filed, filing_id)
)
SELECT filing_id, cik, previous_filing_id, len(new_names) - kept AS added,
       len(old_names) - kept AS dropped, kept,
       (added + dropped) / nullif(added + dropped + kept, 0) AS churn
FROM (SELECT *, len(list_intersect(new_names, old_names)) AS kept FROM pairs)
WHERE previous_filing_id IS NOT NULL
"""

FREQUENT_CUSTOM_CONCEPTS = f"""
SELECT local_name, count(*) AS facts FROM ({_CUSTOM_FACTS}) GROUP BY local_name
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
"""

SIMILAR_FILERS = f"""
WITH used AS (
    SELECT cik, local_name, count(*) OVER (PARTITION BY cik) AS size
    FROM ({_CUSTOM_FACTS}) GROUP BY cik, local_name QUALIFY size >= 5
)
SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) AS shared_names,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM used a JOIN used b ON a.local_name = b.local_name AND a.cik < b.cik
GROUP BY a.cik, b.cik, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""

EXACT_DISTINCT_CONCEPTS = f"""
SELECT bucket, count(DISTINCT lower(elem_name)) AS concepts, count(DISTINCT cik) AS companies
FROM (
    SELECT elem_name, facts.cik,
           unnest([strftime(filed, '%Y-%m'), strftime(filed, '%Y'), 'all']) AS bucket
    FROM ({_CUSTOM_FACTS}) facts JOIN ({CURRENT_FILINGS}) USING (filing_id)
)
GROUP BY bucket
"""

SORTED_STANDARD_AMOUNTS = f"""
SELECT concept, unit, year(period_end)::INT AS report_year,
       ((10 * span_days + 152) // 304)::INT AS span_months,
       list_sort(list(amount)) AS amounts
FROM ({REPORTED_AMOUNTS}) WHERE starts_with(concept, 'us-gaap:')
GROUP BY concept, unit, report_year, span_months
"""
