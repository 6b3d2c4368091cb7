"""DuckDB SQL for the filing document queries.

DuckDB has no HTML entity lookup table, so only the most common named entities are decoded.
"""

from filingflow.queries.expressions_sql import words
from filingflow.queries.financials_sql import REPORTED_AMOUNTS
from filingflow.queries.inputs_sql import CURRENT_FILINGS

TAG = "<[A-Za-z/!?][^>]*>"

SHOWN_MARKUP = r"""
SELECT filing_id, regexp_replace(
    html,
    '(?is)<!--.*?(-->|$)|<script[\s/>].*?(</script\b[^>]*>|$)|<style[\s/>].*?(</style\b[^>]*>|$)',
    ' ', 'g'
) AS markup
FROM filing_docs
"""


def _clean_markup(markup: str) -> str:
    tokens = rf"regexp_extract_all(regexp_replace({markup}, '{TAG}', ' ', 'g'), '&#?\w+;|&|[^&]+')"
    decoded = rf"""array_to_string(list_transform({tokens}, lambda piece: CASE
        WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INT)
        WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;') THEN chr(('0x' || piece[4:-2])::INT)
        ELSE coalesce(MAP {{
            '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''', '&nbsp;': ' '
        }}[piece], piece) END), '')"""
    return rf"trim(regexp_replace({decoded}, '[ \t\r\n\xA0]+', ' ', 'g'), ' ')"


HTML_DOCUMENT_TEXT = rf"""
SELECT filing_id,
       lower(regexp_extract(start_tags[1], '<([^\s/>]+)', 1)) AS root_tag,
       {_clean_markup("titles[1]")} AS title,
       {_clean_markup("markup")} AS visible_text
FROM (
    SELECT *,
           list_filter(regexp_extract_all(markup, '{TAG}'), lambda t: t[2] NOT IN ('/', '!', '?'))
               AS start_tags,
           regexp_extract_all(markup, '(?is)<title\b[^>]*>(.*?)</title\b[^>]*>', 1) AS titles
    FROM ({SHOWN_MARKUP})
)
"""

DOCUMENT_SECTIONS = rf"""
WITH marked AS (
    SELECT filing_id, string_split(
        regexp_replace(' ' || visible_text, ' (?i:item) (\d\d?[A-Za-z]?\.)', chr(1) || '\1', 'g'),
        chr(1)
    )[2:] AS pieces
    FROM ({HTML_DOCUMENT_TEXT})
),
sections AS (
    SELECT filing_id, place, upper(split_part(piece, '.', 1)) AS item_code,
           trim(piece[instr(piece, '.') + 1:], ' ') AS section_text
    FROM (
        SELECT filing_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM marked
    )
)
SELECT filing_id, item_code, section_text,
       if(section_text = '', 0, len(string_split(section_text, ' ')))::INT AS word_count,
       (count(*) OVER code)::INT AS markers
FROM sections
WINDOW code AS (PARTITION BY filing_id, item_code)
QUALIFY row_number() OVER (code ORDER BY length(section_text) DESC, place) = 1
"""

DOCUMENT_TABLE_CELLS = rf"""
WITH tokens AS (
    SELECT filing_id, place, token,
           lower(regexp_extract(token, '(?i)^<(/?(td|th|tr|table))[\s/>]', 1)) AS tag
    FROM (
        SELECT filing_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT *, regexp_extract_all(markup, '{TAG}|<|[^<]+') AS tokens FROM ({SHOWN_MARKUP}))
    )
),
in_tables AS (
    SELECT *, count(*) FILTER (tag = 'table') OVER so_far AS table_no,
           count(*) FILTER (tag <> '') OVER so_far AS stretch
    FROM tokens WINDOW so_far AS (PARTITION BY filing_id ORDER BY place)
),
in_rows AS (
    SELECT *, count(*) FILTER (tag = 'tr') OVER (PARTITION BY filing_id, table_no ORDER BY place)
                  AS row_no
    FROM in_tables
),
cells AS (
    SELECT filing_id, table_no::INT AS table_no, row_no::INT AS row_no,
           (row_number() OVER (PARTITION BY filing_id, table_no, row_no ORDER BY stretch))::INT
               AS cell_no,
           string_agg(token, '' ORDER BY place) AS cell
    FROM in_rows GROUP BY filing_id, table_no, row_no, stretch HAVING max(tag) IN ('td', 'th')
),
texts AS (SELECT * EXCLUDE (cell), {_clean_markup("cell")} AS cell_text FROM cells)
SELECT * EXCLUDE (bare), CASE
    WHEN regexp_full_match(bare, '-?\d{{1,18}}(\.\d{{1,6}})?') THEN bare::DECIMAL(38,6)
    WHEN regexp_full_match(bare, '\(\d{{1,18}}(\.\d{{1,6}})?\)') THEN -bare[2:-2]::DECIMAL(38,6)
END AS amount
FROM (SELECT *, regexp_replace(cell_text, '[$, ]', '', 'g') AS bare FROM texts)
"""

_WORD_LISTS = f"""
SELECT filing_id, {words("visible_text")} AS words
FROM ({HTML_DOCUMENT_TEXT}) WHERE visible_text IS NOT NULL
"""

DOCUMENT_TEXT_SEARCH = f"""
WITH texts AS ({_WORD_LISTS}),
counts AS (
    SELECT filing_id, word, count(*) AS t, count(*) OVER (PARTITION BY word) AS n,
           any_value(size) / (SELECT avg(len(words)) FROM texts) AS relative_size
    FROM (SELECT filing_id, len(words) AS size, unnest(words) AS word FROM texts)
    GROUP BY filing_id, word
),
searched AS (
    SELECT DISTINCT search_id, unnest({words("search_text")}) AS word
    FROM searches WHERE search_kind = 'text'
),
scores AS (
    SELECT search_id, filing_id,
           sum(ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5))
               * 2.2 * t / (t + 1.2 * (0.25 + 0.75 * relative_size))) AS score
    FROM searched JOIN counts USING (word) GROUP BY search_id, filing_id
)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, filing_id))::INT
           AS place,
       filing_id, score
FROM scores QUALIFY place <= 10
"""

ANNUAL_REPORT_TEXT_CHANGE = f"""
WITH texts AS ({_WORD_LISTS}),
counts AS (
    SELECT filing_id, word, count(*) AS n
    FROM (SELECT filing_id, unnest(words) AS word FROM texts) GROUP BY filing_id, word
),
reports AS (
    SELECT filing_id, cik, filed, coalesce(sum(n), 0)::BIGINT AS word_count,
           count(word) AS vocabulary, sqrt(sum(n * n)) AS norm
    FROM ({CURRENT_FILINGS}) JOIN texts USING (filing_id) LEFT JOIN counts USING (filing_id)
    WHERE form_type = '10-K' GROUP BY filing_id, cik, filed
),
pairs AS (
    SELECT *, lag(filing_id) OVER in_time AS previous_filing_id,
           lag(vocabulary) OVER in_time AS old_vocabulary, lag(norm) OVER in_time AS old_norm
    FROM reports WINDOW in_time AS (PARTITION BY cik ORDER BY filed, filing_id)
),
shared AS (
    SELECT pairs.filing_id, count(*) AS shared_words, sum(a.n * b.n) AS product
    FROM pairs
    JOIN counts a ON a.filing_id = pairs.filing_id
    JOIN counts b ON b.filing_id = previous_filing_id AND b.word = a.word
    GROUP BY pairs.filing_id
)
SELECT filing_id, cik, previous_filing_id, coalesce(product, 0) / (norm * old_norm) AS cosine,
       word_count, vocabulary - coalesce(shared_words, 0) AS new_words,
       old_vocabulary - coalesce(shared_words, 0) AS dropped_words
FROM pairs LEFT JOIN shared USING (filing_id)
WHERE previous_filing_id IS NOT NULL
"""

DOCUMENT_AMOUNT_TIE_OUT = f"""
WITH figures AS (SELECT * EXCLUDE (cell_text) FROM ({DOCUMENT_TABLE_CELLS}) WHERE amount <> 0),
reports AS (SELECT filing_id, concept, period_end, abs(amount) AS size FROM ({REPORTED_AMOUNTS})),
ties AS (
    SELECT filing_id, table_no, row_no, cell_no, scale_factor, concept, period_end,
           count(*) OVER (PARTITION BY filing_id, table_no, row_no, cell_no, scale_factor) AS found
    FROM (SELECT *, unnest([1, 1000, 1000000]) AS scale_factor FROM figures)
    JOIN reports USING (filing_id)
    WHERE size = abs(amount) * scale_factor
    QUALIFY row_number() OVER (
        PARTITION BY filing_id, table_no, row_no, cell_no
        ORDER BY scale_factor, period_end DESC, concept
    ) = 1
)
SELECT figures.*,
       CASE WHEN found > 0 THEN 'tied'
            WHEN filing_id IN (SELECT filing_id FROM reports) THEN 'unmatched'
            ELSE 'no_facts' END AS status,
       scale_factor, coalesce(found, 0) AS matches, concept, period_end
FROM figures LEFT JOIN ties USING (filing_id, table_no, row_no, cell_no)
"""
