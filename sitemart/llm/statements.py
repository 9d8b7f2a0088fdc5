"""Reference SQL queries for cross-checking the output of selected corpus jobs in DuckDB."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
  SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents
), items AS (
  SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 13) AS width
  FROM benchmark
  WHERE width > 0
), item_windows AS (
  SELECT item_id,
         unnest([array_to_string(words[n + 1:n + width], ' ')
                 FOR n IN range(len(words) - width + 1)]) AS passage
  FROM items
), doc_windows AS (
  SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
         unnest([array_to_string(words[n + 1:n + width], ' ')
                 FOR n IN range(len(words) - width + 1)]) AS passage
  FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)
), hits AS (
  SELECT doc_id, item_id, unnest(range(start, start + width)) AS word_no
  FROM doc_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words,
       count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
  SELECT doc_id,
         list_distinct([array_to_string(words[n + 1:n + 3], ' ')
                        FOR n IN range(greatest(len(words) - 2, least(len(words), 1)))]) AS shingles
  FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents)
), members AS (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
), links AS MATERIALIZED (
  SELECT a.doc_id, b.doc_id AS other
  FROM members a JOIN members b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM docs
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
