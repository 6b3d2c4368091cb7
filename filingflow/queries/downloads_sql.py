"""DuckDB SQL for the request log queries."""

CLASSIFIED_REQUESTS = """
SELECT DISTINCT *, CASE
    WHEN elapsed_ms > 10000 THEN 'timeout'
    WHEN http_code IS NULL THEN 'url_error'
    WHEN http_code BETWEEN 200 AND 299 THEN 'ok'
    WHEN http_code BETWEEN 300 AND 399 AND redirect_url IS NOT NULL THEN 'redirect'
    ELSE 'http_error'
END AS status
FROM request_log
"""

DOWNLOAD_OUTCOMES = f"""
WITH tries AS (
    SELECT *,
           (row_number() OVER (PARTITION BY url ORDER BY requested_at, request_id))::INT AS attempts
    FROM ({CLASSIFIED_REQUESTS})
),
ends AS (
    SELECT url, min(attempts) FILTER (status IN ('ok', 'redirect')) AS answered_at, count(*) AS n
    FROM tries GROUP BY url
)
SELECT url, status, attempts, http_code, coalesce(answered_at > attempts, false) AS recovered
FROM tries JOIN ends USING (url)
WHERE attempts = least(answered_at, 3, n)
"""

REDIRECT_CHAINS = """
WITH RECURSIVE last_requests AS (
    SELECT * FROM request_log
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, request_id DESC) = 1
),
redirects AS (
    SELECT url, redirect_url FROM last_requests
    WHERE http_code BETWEEN 300 AND 399 AND redirect_url IS NOT NULL
),
walks AS (
    SELECT url, redirect_url AS reached, [url] AS visited FROM redirects
    UNION ALL
    SELECT walks.url, redirect_url, list_append(visited, reached)
    FROM walks JOIN redirects ON redirects.url = reached
    WHERE NOT list_contains(visited, reached)
),
ends AS (FROM walks WHERE reached NOT IN (SELECT url FROM redirects))
SELECT redirects.url, reached AS final_url, len(visited)::INT AS hops,
       CASE WHEN reached IS NULL THEN 'loop'
            WHEN request_id IS NULL THEN 'unknown'
            WHEN http_code BETWEEN 200 AND 299 THEN 'ok' ELSE 'failed' END AS outcome
FROM redirects LEFT JOIN ends USING (url) LEFT JOIN last_requests ON last_requests.url = reached
"""
