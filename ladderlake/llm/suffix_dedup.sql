-- builds on: document_words
-- Bytes are pairs of hexadecimal digits. Windows are cut from short blocks, as a cut reads its text from the start.
WITH spelled AS (
    SELECT doc_id, strlen(text) AS n_bytes, hex(encode(text)) AS digits FROM document_words
), blocks AS MATERIALIZED (
    SELECT doc_id, first, substr(digits, 2 * first + 1, 2 * 399) AS block
    FROM (SELECT *, unnest(range(0, n_bytes - 199, 200)) AS first FROM spelled)
), windows AS (
    SELECT doc_id, first + step AS start, md5_number(substr(block, 2 * step + 1, 2 * 200)) AS passage
    FROM (SELECT *, unnest(range(strlen(block) // 2 - 199)) AS step FROM blocks)
), repeated AS (
    SELECT doc_id, start, coalesce(start - lag(start) OVER (PARTITION BY doc_id ORDER BY start) > 200, true) AS opens
    FROM windows WHERE passage IN (SELECT passage FROM windows GROUP BY ALL HAVING count(*) > 1)
), runs AS (
    SELECT doc_id, {start: min(start)::INT, stop: max(start)::INT + 200} AS span
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY doc_id ORDER BY start) AS run FROM repeated)
    GROUP BY doc_id, run
), gaps AS (
    SELECT *, lag(span.stop, 1, 0) OVER (PARTITION BY doc_id ORDER BY span) AS gap FROM runs
), cuts AS (
    SELECT doc_id, sum(span.stop - span.start) AS n_removed, list(span ORDER BY span) AS repeats,
           string_agg(substr(digits, 2 * gap + 1, 2 * (span.start - gap)), '' ORDER BY span) AS head,
           max(span.stop) AS tail
    FROM gaps JOIN spelled USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed, coalesce(len(cuts.repeats), 0) AS n_spans,
       sha256(unhex(coalesce(head || substr(digits, 2 * tail + 1), digits))) AS kept_sha256,
       coalesce(cuts.repeats, []) AS repeats
FROM spelled LEFT JOIN cuts USING (doc_id)
