-- builds on: document_words, word_places, document_lines
WITH windows AS (
    SELECT *, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM word_places WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT *, max(n_times) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) > 1 AS is_repeat
    FROM (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) AS n_times FROM windows)
), of_words AS (
    SELECT doc_id, sum(length(word))::BIGINT AS n_chars, count(*) FILTER (is_repeat) AS n_repeats
    FROM covered GROUP BY doc_id
), of_lines AS (
    SELECT doc_id, count(*) FILTER (has_word) AS n_lines, count(DISTINCT line) FILTER (has_word) AS n_different,
           count(*) FILTER (regexp_matches(line, '^[ \t\r]*[-*•]')) AS n_bullet_lines,
           count(*) FILTER (regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')) AS n_ellipsis_lines
    FROM document_lines GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words, coalesce(n_chars, 0) AS word_chars, n_lines - n_different AS n_dup_lines,
           coalesce(n_repeats, 0) AS n_repeat_words,
           length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(text, '[^\pL\pM]+', '', 'g')) AS n_letters,
           length(regexp_replace(text, '\P{Lu}+', '', 'g')) AS n_capitals
    FROM document_words JOIN of_lines USING (doc_id) LEFT JOIN of_words USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::INT
           + 4 * (100 * n_symbols > 25 * n_words)::INT
           + 8 * (100 * n_capitals > 60 * n_letters)::INT
           + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
           + 32 * (100 * n_letters < 50 * word_chars)::INT
           + 64 * (100 * n_dup_lines > 30 * n_lines)::INT
           + 128 * (100 * n_bullet_lines > 90 * n_lines)::INT
           + 256 * (100 * n_ellipsis_lines > 30 * n_lines)::INT AS failed_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed_bits % 4 > 0 AS base_failed,
       failed_bits IN (0, 64, 128, 256) AS kept, n_lines, n_letters, n_capitals, n_bullet_lines, n_ellipsis_lines,
       failed_bits, 2 AS policy_version
FROM ledger
