"""DuckDB SQL for the final output of the streaming jobs, computed over the full history."""

from filingflow.queries.catalog_sql import CATALOG_WRITES
from filingflow.queries.downloads_sql import CLASSIFIED_REQUESTS
from filingflow.queries.expressions_sql import (
    publication_epoch_seconds,
    local_publication_time,
)

STREAM_CATALOG_UPSERT = f"""
SELECT * EXCLUDE (write_no) FROM ({CATALOG_WRITES})
QUALIFY write_no = max(write_no) OVER (PARTITION BY company, published, filing_id)
"""

STREAM_DAILY_FILING_COUNTS = f"""
SELECT ({local_publication_time("pub_date")})::DATE AS published, form_type, count(*) AS listing_count,
       count(DISTINCT filing_id) AS filings,
       count(*) FILTER (epoch(received_at) - {publication_epoch_seconds("pub_date")} > 86400)
           AS late_listings
FROM listings WHERE published IS NOT NULL AND form_type IS NOT NULL
GROUP BY published, form_type
"""

STREAM_DOWNLOAD_HEALTH = f"""
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day,
       lower(regexp_extract(url, '://([^/]*)', 1)) AS host_name, count(*) AS requests,
       count(*) FILTER (status = 'timeout') AS timeouts,
       count(*) FILTER (status = 'url_error') AS url_errors,
       count(*) FILTER (status = 'http_error') AS http_errors,
       (timeouts + url_errors + http_errors) / requests AS failure_rate,
       max(elapsed_ms) AS max_elapsed_ms
FROM ({CLASSIFIED_REQUESTS}) GROUP BY request_day, host_name
"""

STREAM_WATCHLIST_ALERTS = """
SELECT cik, watched_form, filing_id, listing_id, form_type, received_at
FROM listings
JOIN (SELECT DISTINCT cik, coalesce(form_type, '10-K') AS watched_form FROM lookups) USING (cik)
WHERE starts_with(form_type, watched_form)
QUALIFY row_number() OVER (
    PARTITION BY cik, watched_form, filing_id ORDER BY received_at, listing_id
) = 1
"""

STREAM_DOCUMENT_ARRIVAL = """
SELECT listing_id, l.filing_id, url IS NOT NULL AS arrived, url,
       (floor(epoch(fetched_at)) - floor(epoch(received_at)))::BIGINT AS wait_seconds
FROM listings l
LEFT JOIN filing_docs d
  ON d.filing_id = l.filing_id AND html IS NOT NULL
 AND abs(epoch_us(fetched_at) - epoch_us(received_at)) <= 86400000000
WHERE starts_with(form_type, '10-K')
"""
