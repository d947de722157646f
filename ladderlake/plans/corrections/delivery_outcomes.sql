-- builds on: cleaned_deliveries, merged_panel
SELECT file_id, year, n_rows, n_rows - n_valid AS n_invalid, n_valid - coalesce(n_stored, 0) AS n_superseded,
       coalesce(n_stored, 0) AS n_in_force
FROM (
    SELECT file_id, year, count(*) AS n_rows, count(*) FILTER (is_valid) AS n_valid FROM cleaned_deliveries GROUP BY ALL
) LEFT JOIN (SELECT file_id, count(*) AS n_stored FROM merged_panel GROUP BY ALL) USING (file_id)
