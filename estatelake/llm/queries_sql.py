"""DuckDB reference SQL that defines the expected results of selected corpus queries."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to, NULL::VARCHAR AS error
FROM linked
"""

_WORDS = r"""
regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, words, least(len(words), 10) AS size
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), windows AS (
    SELECT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)
), places AS (
    SELECT doc, start,
        list(word) OVER (PARTITION BY doc ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
            AS ahead
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
), stretches AS (
    SELECT doc, start, size, array_to_string(ahead[1:size], ' ') AS phrase
    FROM places, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT [item_id]) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS ids
    FROM (
        SELECT doc, item_id, unnest(range(start, start + size)) AS word
        FROM stretches JOIN windows USING (size, phrase)
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""
