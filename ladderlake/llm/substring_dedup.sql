-- builds on: document_words, word_places
WITH windows AS (
    SELECT *, md5_number(string_agg(word, ' ') OVER ahead) AS passage
    FROM word_places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT *, place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM starts
), removed AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM judged WHERE is_removed
), runs AS (
    SELECT doc_id, {start: min(place)::INT, stop: max(place)::INT + 1} AS span FROM removed GROUP BY doc_id, run
), cuts AS (
    SELECT doc_id, sum(span.stop - span.start) AS n_removed, list(span ORDER BY span) AS repeats FROM runs GROUP BY ALL
), rests AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS kept FROM judged WHERE NOT is_removed GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256, coalesce(repeats, []) AS repeats
FROM document_words LEFT JOIN cuts USING (doc_id) LEFT JOIN rests USING (doc_id)
