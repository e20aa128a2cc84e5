"""DuckDB reference queries for testing the parts of the text jobs' output expressible in SQL."""

PHRASE_POSITIONS = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), following AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
), places AS (
    SELECT doc_id, place, CASE
        WHEN ahead = 'under the mit license ' THEN 'mit'
        WHEN ahead = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(ahead, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM following WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

WORD_COUNTS = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

VERBATIM_LEAKS = """
SELECT doc_id, EXISTS (SELECT 1 FROM benchmark b WHERE contains(d.text, b.text)) AS contaminated
FROM documents d
"""
