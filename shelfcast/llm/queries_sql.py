"""DuckDB reference queries for the corpus jobs that have a single exact result."""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS start
    FROM worded WHERE len(words) > 0
), grams AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS gram FROM starts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS links
FROM reached GROUP BY doc_id
"""

ARCHIVE_ROUND_TRIP = r"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), judged AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1]
           FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to,
       coalesce(nullif(replace(url, ' ', '%20'), ''), 'about:blank') AS url,
       NULL::VARCHAR AS problem
FROM judged
"""

EXACT_DUPLICATES = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM hashed
"""

WITHOUT_BOILERPLATE = r"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY text) AS page FROM documents
), split AS (
    SELECT doc_id, source, page, string_split(text, chr(10)) AS parts,
           max(page) OVER (PARTITION BY source) AS site_pages
    FROM numbered
), lines AS (
    SELECT doc_id, source, page, site_pages,
           unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM split
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
), judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS pages,
           content <> '' AND pages >= 3 AND 100 * pages > site_pages AS dropped
    FROM trimmed
), cleaned AS (
    SELECT doc_id, count(*) FILTER (dropped) AS dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(dropped_lines, 0)::INT AS dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
