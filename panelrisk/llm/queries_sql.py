"""DuckDB SQL equivalents of the corpus queries, for the results that can be expressed in SQL."""

from panelrisk.llm.quality import STOP_WORDS

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_STOP_SPELLINGS = sorted(
    {form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())}
)

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM intersections JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

DOCUMENT_QUALITY_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines, coalesce(n, 0) AS n_repeat_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([word FOR word IN words IF list_contains({_STOP_SPELLINGS}, word)]) AS n_stop_words,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipses
    FROM split LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repetitive' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN n_words >= 50 AND 20 * n_stop_words < n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN n_words >= 50 AND 10 * n_bullets > 9 * n_lines THEN 'mostly_bullets' END,
        CASE WHEN n_words >= 50 AND 2 * n_ellipses > n_lines THEN 'cut_off_lines' END) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
"""

# The ``document_likelihoods`` columns that need no hidden states. DuckDB has no CRC-32, so it is computed bit by bit.
UNIGRAM_LIKELIHOODS_SQL = f"""
WITH folds AS (
    SELECT doc_id, list_append(regexp_extract_all({_LOWERED}, {_WORD}), '') AS tokens,
           flatten([[(ascii(c) >> i) & 1 FOR i IN range(8)] FOR c IN string_split(doc_id::VARCHAR, '')]) AS bits,
           xor(list_reduce(bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295), 4294967295)
               % 5 = 1 AS held_out
    FROM documents
), occurrences AS (
    SELECT doc_id, held_out, unnest(tokens) AS token FROM folds
), lexicon AS (
    SELECT token, count(*) AS c FROM occurrences WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM lexicon
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM occurrences LEFT JOIN lexicon USING (token), totals GROUP BY doc_id, held_out, n
"""
