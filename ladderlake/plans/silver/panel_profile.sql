-- builds on: exact_panel
SELECT count(*) AS n_rows, count(DISTINCT country) AS n_countries, coalesce(list_sort(list(DISTINCT year)), []) AS years
FROM exact_panel
