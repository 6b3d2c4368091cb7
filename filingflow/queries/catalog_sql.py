"""DuckDB reference SQL for building the catalog from listings and querying it."""

from filingflow.queries.expressions_sql import (
    date,
    publication_epoch_seconds,
    local_publication_time,
)

CATALOG_WRITES = f"""
SELECT company_name AS company, ({local_publication_time("pub_date")})::DATE AS published, filing_id,
       item_link AS rss_link, coalesce(enclosure_urls[1], guid) AS xbrl_link, form_type,
       {date("period_text", "%Y%m%d")} AS rpt_period, raw_xml AS full_rss,
       row_number() OVER (
           ORDER BY batch_seq, {publication_epoch_seconds("pub_date")}, filing_id, listing_id
       ) AS write_no
FROM listings WHERE company IS NOT NULL AND published IS NOT NULL
"""

CATALOG_UPSERT = f"""
SELECT * EXCLUDE (filing_id, write_no) FROM ({CATALOG_WRITES})
QUALIFY write_no = max(write_no) OVER (PARTITION BY company, published)
"""

CATALOG_DATE_RANGE = f"""
SELECT lookup_id, (row_number() OVER (PARTITION BY lookup_id ORDER BY published))::INT AS place,
       company, published, catalog.form_type, rpt_period, rss_link, xbrl_link
FROM lookups JOIN ({CATALOG_UPSERT}) catalog ON company = company_name
WHERE (date_from IS NULL OR published >= date_from) AND (date_to IS NULL OR published <= date_to)
"""

CATALOG_KEY_COLLISIONS = f"""
SELECT company, published, filing_id AS lost_filing_id, form_type AS lost_form,
       first_value(filing_id) OVER same_key AS kept_filing_id,
       first_value(form_type) OVER same_key AS kept_form
FROM ({CATALOG_WRITES})
WINDOW same_key AS (PARTITION BY company, published ORDER BY write_no DESC)
QUALIFY filing_id <> kept_filing_id
    AND write_no = max(write_no) OVER (PARTITION BY company, published, filing_id)
"""
