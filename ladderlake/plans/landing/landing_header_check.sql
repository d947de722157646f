-- builds on: file_lines, file_headers
WITH faults AS (
    SELECT file_id,
           list_sort(list_distinct(list_filter(names,
               lambda name: len(list_filter(names, lambda other: other = name)) > 1))) AS shared,
           list_sort(list_filter(sources, lambda source: NOT list_contains(names, source))) AS absent
    FROM file_headers
), sizes AS (
    SELECT file_id, count(*) - 1 AS n_rows FROM file_lines GROUP BY file_id
)
SELECT file_id, try_cast(regexp_extract(file_name, '^(201[5-9])\.csv$', 1) AS INTEGER) AS year,
       CASE WHEN year IS NULL THEN 'ignored' WHEN faults.file_id IS NULL THEN 'empty'
            WHEN len(shared) > 0 THEN 'collision' WHEN len(absent) > 0 THEN 'missing' ELSE 'accepted' END AS status,
       CASE WHEN len(shared) > 0 THEN array_to_string(shared, ',')
            WHEN len(absent) > 0 THEN array_to_string(absent, ',') END AS problem_columns,
       coalesce(n_rows, 0) AS n_rows
FROM landing_files LEFT JOIN faults USING (file_id) LEFT JOIN sizes USING (file_id)
