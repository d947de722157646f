-- builds on: document_words, word_places
-- Every pair of documents with a common shingle is compared.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', small, lead(small) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM (
        SELECT *, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS small FROM word_places
    )
    QUALIFY place = 0 OR place + 2 <= n_words
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sets one JOIN sets other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS goal FROM document_words
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = goal
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(goal) AS component_id, min(goal) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
GROUP BY doc_id
