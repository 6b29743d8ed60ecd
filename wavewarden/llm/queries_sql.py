"""DuckDB reference queries for testing the reports that can be expressed in SQL."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM texts),
placed AS (SELECT is_item, id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY is_item, id ORDER BY place ROWS 4 PRECEDING)
    QUALIFY place >= 5),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item),
pairs AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING share >= 0.8)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       coalesce(max(share), 0) AS containment,
       first(item_id ORDER BY share DESC, item_id) AS best_item
FROM documents LEFT JOIN pairs USING (doc_id) GROUP BY doc_id
"""

COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents),
lines AS (SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           [l FOR l IN string_split(t, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS words
    FROM placed QUALIFY place >= 8),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS n
    FROM (SELECT doc_id, place, unnest(range(8)) AS back FROM repeated) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(w) AS n_words,
           length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
           length(regexp_replace(t, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           len(regexp_extract_all(t, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN covered USING (doc_id)),
judged AS (
    SELECT *, [
        n_words < 20, 100 * n_repeat_words > 30 * n_words,
        100 * n_symbols > 25 * n_words, 100 * n_capitals > 60 * n_letters,
        100 * n_dup_lines > 60 * n_lines, 100 * n_letters < 30 * word_chars,
        100 * n_symbols > 10 * n_words, 100 * n_dup_lines > 30 * n_lines,
        100 * n_letters < 60 * word_chars, word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
        n_words < 3 * n_lines]::INT[] AS failed
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       list_sum(failed[:2]) > 0 AS base_failed,
       list_sum(failed[:6]) = 0 AND list_sum(failed[7:]) <= 1 AS kept,
       list_sum([bit << (place - 1) FOR bit, place IN failed])::BIGINT AS failed_bits
FROM judged
"""
