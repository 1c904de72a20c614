"""DuckDB reference queries over a ``documents`` view, for the results expressible in SQL."""

EXACT_DUPLICATE_GROUPS = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW same AS (PARTITION BY text)
"""

RULE_OUTCOMES = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS content
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}'))) AS n_unlettered,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')))
               AS n_cut_off
    FROM split LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND 100 * n_symbols <= 10 * n_words AND 100 * n_dup_lines <= 30 * n_lines
           AND 100 * n_capitals <= 40 * word_chars AND 100 * n_unlettered <= 20 * n_words
           AND 100 * n_cut_off <= 30 * n_lines AS kept
FROM measured
"""
