"""DuckDB SQL for the queries on XBRL element and context rows."""

from filingflow.queries.expressions_sql import (
    amount,
    date,
    is_custom,
    is_number,
    trim_whitespace,
)
from filingflow.queries.inputs_sql import (
    CURRENT_FILINGS,
    DISTINCT_FACTS,
    FILING_HEADERS,
    TYPED_CONTEXTS,
)

FILING_CONTEXTS = f"SELECT * EXCLUDE (dims) FROM ({TYPED_CONTEXTS})"

CUSTOM_FACT_ROWS = f"""
WITH facts AS (
    SELECT f.filing_id, pos, lower(elem_name) AS xbrl, period_date,
           coalesce({trim_whitespace("elem_text")}, '') AS stated,
           CASE WHEN stated = '' THEN 'empty'
                WHEN {is_number("stated")} THEN 'number' ELSE 'text' END AS value_kind,
           CASE WHEN regexp_full_match(decimals, '[+-]?[0-9]+')
                 AND regexp_full_match(stated, '[+-]?[0-9]+')
                THEN abs(try_cast(decimals AS BIGINT)) END AS places
    FROM ({DISTINCT_FACTS}) f
    JOIN ({TYPED_CONTEXTS}) c ON c.filing_id = f.filing_id AND context_id = context_ref
    WHERE {is_custom("elem_name")}
)
SELECT filing_id, pos, xbrl, period_date, value_kind,
       CASE WHEN value_kind = 'empty' THEN 0
            WHEN length(stated) > places THEN stated::DOUBLE / pow(10, places)
            WHEN value_kind = 'number' THEN stated::DOUBLE END AS value,
       CASE WHEN value_kind = 'text' THEN stated END AS value_text,
       CASE WHEN value_kind = 'number' THEN try_cast(stated AS DECIMAL(38,10)) END AS value_exact
FROM facts
"""

ATTACH_HEADERS = (
    f"SELECT * FROM ({CUSTOM_FACT_ROWS}) JOIN ({FILING_HEADERS}) USING (filing_id)"
)

INSTANCE_QUALITY_REPORT = f"""
WITH facts AS ({DISTINCT_FACTS}),
contexts AS (SELECT DISTINCT * FROM xbrl_contexts),
findings AS (
    SELECT filing_id, 'repeated_rows' AS finding, count(*) - count(DISTINCT pos) AS n
    FROM xbrl_elements GROUP BY filing_id
    UNION ALL
    SELECT filing_id, 'repeated_rows', count(*) - count(DISTINCT pos)
    FROM xbrl_contexts GROUP BY filing_id
    UNION ALL
    SELECT filing_id, 'facts', 1 FROM facts
    UNION ALL
    SELECT f.filing_id, 'dangling_facts', 1
    FROM facts f ANTI JOIN contexts c ON c.filing_id = f.filing_id AND context_id = context_ref
    UNION ALL
    SELECT filing_id, 'bad_numbers', 1 FROM facts
    WHERE unit_ref IS NOT NULL AND {trim_whitespace("elem_text")} <> '' AND NOT {is_number("elem_text")}
    UNION ALL
    SELECT c.filing_id, 'unused_contexts', count(DISTINCT context_id)
    FROM contexts c ANTI JOIN facts f ON c.filing_id = f.filing_id AND context_id = context_ref
    GROUP BY c.filing_id
    UNION ALL
    SELECT filing_id, 'repeated_ids', 1 FROM contexts WHERE context_id IS NOT NULL
    GROUP BY filing_id, context_id HAVING count(*) > 1
    UNION ALL
    SELECT filing_id, 'bad_dates', count(DISTINCT pos)
    FROM (SELECT *, unnest([instant_text, start_text, end_text]) AS written FROM contexts)
    WHERE written IS NOT NULL AND {date("written")} IS NULL
    GROUP BY filing_id
)
SELECT filing_id,
       sum(if(finding = 'repeated_rows', n, 0))::BIGINT AS repeated_rows,
       sum(if(finding = 'facts', n, 0))::BIGINT AS facts,
       sum(if(finding = 'dangling_facts', n, 0))::BIGINT AS dangling_facts,
       sum(if(finding = 'bad_numbers', n, 0))::BIGINT AS bad_numbers,
       sum(if(finding = 'unused_contexts', n, 0))::BIGINT AS unused_contexts,
       sum(if(finding = 'repeated_ids', n, 0))::BIGINT AS repeated_ids,
       sum(if(finding = 'bad_dates', n, 0))::BIGINT AS bad_dates
FROM findings GROUP BY filing_id
"""

CONFLICTING_FACTS = f"""
SELECT filing_id, elem_name, context_ref, unit_ref, count(*) AS facts,
       count(DISTINCT amount) AS distinct_amounts, first(amount ORDER BY pos) AS first_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM (SELECT *, {amount("elem_text")} AS amount FROM ({DISTINCT_FACTS}))
WHERE unit_ref IS NOT NULL AND amount IS NOT NULL
GROUP BY filing_id, elem_name, context_ref, unit_ref
HAVING distinct_amounts > 1
"""

HEADER_LISTING_MISMATCHES = f"""
WITH listed AS ({CURRENT_FILINGS}),
headers AS ({FILING_HEADERS}),
compared AS (
    SELECT filing_id, unnest(['form', 'name', 'period']) AS issue,
           unnest([form_type, listed.company_name, period::VARCHAR]) AS listed_text,
           unnest([doc_type, headers.company_name, period_end::VARCHAR]) AS header_text
    FROM listed JOIN headers USING (filing_id)
)
SELECT * FROM compared WHERE lower({trim_whitespace("listed_text")}) <> lower({trim_whitespace("header_text")})
UNION ALL
SELECT filing_id, 'no_instance', NULL, NULL FROM listed ANTI JOIN headers USING (filing_id)
UNION ALL
SELECT filing_id, 'not_listed', NULL, NULL FROM headers ANTI JOIN listed USING (filing_id)
"""
