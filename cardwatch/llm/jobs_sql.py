"""DuckDB reference queries for the corpus jobs expressible in SQL, comparing every word window."""

_LOWERED = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz')"""
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORD_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WHITESPACE_TOKEN_PATTERN}) AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onward AS passage FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER onward = 13),
removed AS (
    SELECT DISTINCT doc_id, place + unnest(range(13)) AS place, true AS gone
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)))
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD_TOKEN_PATTERN}) AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, {_WORD_TOKEN_PATTERN}) AS words,
           least(len(words), 10) AS size
    FROM benchmark),
wanted AS (
    SELECT item_id::VARCHAR AS item, size, words[place + 1 : place + size] AS passage
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS place FROM items WHERE size > 0)),
onward AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)),
windows AS (
    SELECT doc_id, place, words[1 : size] AS passage
    FROM onward JOIN (SELECT DISTINCT size FROM wanted) ON size <= len(words)),
hits AS (
    SELECT doc_id, item, place + unnest(range(size)) AS place
    FROM windows JOIN wanted USING (passage))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
