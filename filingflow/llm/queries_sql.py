"""DuckDB SQL reference implementations of some corpus queries, using simpler algorithms.

The statements expect one row per ``doc_id`` or ``page_id``.
"""

# Remove a line if it is long and occurred earlier, or if it occurred earlier together with one of
# its adjacent lines.
DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), paired AS (
    SELECT *, lead(line) OVER (PARTITION BY doc_id ORDER BY line_no) AS next_line
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), repeated AS (
    SELECT doc_id, line_no,
        length(line) >= 20
            AND row_number() OVER (PARTITION BY line ORDER BY doc_id, line_no) > 1 AS alone,
        next_line IS NOT NULL
            AND row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, line_no) > 1
            AS with_next
    FROM paired
), deleted AS (
    SELECT doc_id, line_no, true AS goes FROM repeated
    QUALIFY alone OR with_next OR lag(with_next) OVER (PARTITION BY doc_id ORDER BY line_no)
), shortened AS (
    SELECT doc_id, count(goes) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN deleted USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(removed, 0)::INTEGER AS n_lines_removed
FROM documents LEFT JOIN shortened USING (doc_id)
"""

# A 13-token window with up to two mismatches always has an exact 4-gram match to align texts on.
CONTAMINATED_DOCUMENTS = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), tokens AS (
    SELECT id, is_item, len(words) AS size, unnest(words) AS token,
        generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT id, is_item, place,
        token || ' ' || lead(token, 1) OVER onwards || ' ' || lead(token, 2) OVER onwards
              || ' ' || lead(token, 3) OVER onwards AS run
    FROM tokens WINDOW onwards AS (PARTITION BY id, is_item ORDER BY place)
), alignments AS (
    SELECT DISTINCT d.id AS doc_id, i.id AS item_id, d.place - i.place AS shift
    FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item
), windows AS (
    SELECT doc_id, item_id, i.size, count(*) OVER behind AS width,
        sum((d.token <> i.token)::INTEGER) OVER behind AS changed
    FROM alignments
    JOIN tokens i ON i.is_item AND i.id = item_id
    JOIN tokens d ON NOT d.is_item AND d.id = doc_id AND d.place = i.place + shift
    WINDOW behind AS (PARTITION BY doc_id, item_id, shift ORDER BY i.place ROWS 12 PRECEDING)
), found AS (
    SELECT doc_id, list_sort(list(DISTINCT item_id)) AS items FROM windows
    WHERE (width = 13 AND changed <= 2) OR (width = size AND size >= 7 AND changed = 0)
    GROUP BY doc_id
)
SELECT doc_id, items IS NOT NULL AS contaminated, coalesce(items, []) AS item_ids
FROM documents LEFT JOIN found USING (doc_id)
"""

# Each character of a base32 digest encodes five bits.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), records AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS holder
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INTEGER + 1]
         FOR place IN range(1, 160, 5)], '') AS payload_digest,
    CASE WHEN page_id = holder THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(holder, page_id) AS refers_to
FROM records
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT *,
            concat_ws(' ', word, lead(word, 1) OVER onwards, lead(word, 2) OVER onwards) AS shingle
        FROM tokens WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
    ) WHERE place <= greatest(size - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT source, target FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, target FROM reach JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
