-- builds on: document_lines
-- One edit leaves either the first or the last half of the shorter line as it was.
WITH firsts AS (
    SELECT line, length(line) AS size, min({doc_id: doc_id, line_no: line_no}) AS place
    FROM document_lines WHERE has_word GROUP BY line
), candidates AS MATERIALIZED (
    SELECT later.line, earlier.line AS other
    FROM (SELECT *, unnest([size - 1, size, size + 1]) AS other_size, (size - 1) // 2 AS half FROM firsts) later
    JOIN firsts earlier ON earlier.size = other_size
    WHERE earlier.place < later.place
      AND (starts_with(earlier.line, left(later.line, half)) OR ends_with(earlier.line, right(later.line, half)))
), near AS (
    -- DuckDB's own edit distance counts bytes, not characters.
    SELECT DISTINCT line, true AS has_partner
    FROM (SELECT *, unnest(range(least(length(line), length(other)) + 1)) AS n_same FROM candidates)
    WHERE left(line, n_same) = left(other, n_same)
      AND (substr(line, n_same + 2) IN (substr(other, n_same + 1), substr(other, n_same + 2))
           OR substr(line, n_same + 1) = substr(other, n_same + 2))
), judged AS (
    SELECT *, has_word AND place = {doc_id: doc_id, line_no: line_no} AS is_first,
           is_first AND has_partner IS NOT NULL AS is_near, has_word AND (is_near OR NOT is_first) AS is_removed
    FROM document_lines LEFT JOIN firsts USING (line) LEFT JOIN near USING (line)
)
SELECT doc_id, count(*) FILTER (has_word) AS n_lines, count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_near) AS n_near,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_removed), '') AS kept_text
FROM judged GROUP BY doc_id
