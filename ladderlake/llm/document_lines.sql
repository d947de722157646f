-- builds on: document_words
SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
FROM (
    SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM document_words)
)
