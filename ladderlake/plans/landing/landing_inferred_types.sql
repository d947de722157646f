-- builds on: accepted_cells
WITH widths AS (
    SELECT file_id, column_name, year,
           max(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL THEN 1
                    WHEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL THEN 2
                    WHEN regexp_full_match(value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                     AND isfinite(try_cast(value AS DOUBLE)) OR value = 'NaN' THEN 3
                    WHEN value IS NOT NULL THEN 4 END) AS width
    FROM accepted_cells
    GROUP BY ALL
)
SELECT file_id, column_name, year, ['int', 'bigint', 'double', 'string'][coalesce(width, 4)] AS file_type,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width) OVER (PARTITION BY year, column_name), 4)] AS year_type
FROM widths
