SELECT file_id, file_name, arrived_at, first_value(file_id) OVER copies AS original_id,
       first_value(arrived_at) OVER copies AS first_arrived_at
FROM landing_files
WINDOW copies AS (PARTITION BY file_name, content ORDER BY arrived_at, file_id)
QUALIFY row_number() OVER copies > 1
