-- Every field of every accepted file under its column name. The header line stands for a column without values.
-- builds on: file_lines, file_headers, landing_header_check
SELECT *
FROM (
    SELECT file_id, year, line_number > 1 AS is_row, unnest(names) AS column_name,
           unnest(if(line_number > 1, fields, [])) AS value
    FROM file_lines JOIN file_headers USING (file_id, year)
    WHERE file_id IN (SELECT file_id FROM landing_header_check WHERE status = 'accepted')
)
WHERE column_name IS NOT NULL
