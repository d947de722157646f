-- builds on: document_words
SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word, len(words) AS n_words
FROM document_words
