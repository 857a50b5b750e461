"""Independent DuckDB SQL reference implementations of selected predefined queries, used in tests."""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three
    FROM words WINDOW later AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, three) > 1
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc, place + unnest([0, 1, 2]) AS covered FROM repeated) GROUP BY doc
), lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ')
           AS form
    FROM (SELECT doc, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), counted AS (
    SELECT doc, line, count(DISTINCT content) OVER (PARTITION BY source, form) AS with_line,
           count(DISTINCT content) OVER (PARTITION BY source) AS on_host,
           with_line > 20 OR (with_line >= 5 AND 10 * with_line > on_host) AS boilerplate
    FROM lines
), line_counts AS (
    SELECT doc, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (boilerplate) AS n_removed_lines,
           sum(length(line) + 1) FILTER (boilerplate) AS removed
    FROM counted GROUP BY doc
), signals AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(removed, 0)::BIGINT AS n_removed_chars,
           10 * coalesce(removed, 0) > 7 * (length(text) + 1) AS depleted
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN line_counts USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, NOT base_failed AND NOT depleted AS kept,
       depleted, n_removed_lines, n_removed_chars
FROM signals
"""

EXACT_COPIES = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(content) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY content)
"""
