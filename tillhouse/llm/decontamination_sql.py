"""DuckDB SQL equivalent of the per-document benchmark contamination report."""

from string import ascii_lowercase, ascii_uppercase

# DuckDB's lower() would also lowercase non-ASCII letters.
_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
)

CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_WORDS}, least(len(words), 10) AS width FROM benchmark),
texts AS (SELECT doc_id, {_WORDS} FROM documents),
windows AS (
    SELECT item_id, unnest([array_to_string(words[i + 1 : i + width], ' ')
        FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0
), passages AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i + 1 : i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0)
), hits AS (
    SELECT doc_id, item_id::varchar AS item, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
