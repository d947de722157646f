-- The non-blank lines of the files named after a year, as lists of fields. Line 1 is the header.
WITH texts AS (
    SELECT file_id, arrived_at, try_cast(left(file_name, 4) AS INTEGER) AS year,
           list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: NOT regexp_full_match(line, '[ \t]*')) AS lines
    FROM landing_files
    WHERE regexp_full_match(file_name, '201[5-9]\.csv')
)
SELECT file_id, arrived_at, year, line_number,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM texts)
