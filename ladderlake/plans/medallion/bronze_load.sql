-- builds on: accepted_cells, landing_header_check
SELECT year, column_name,
       (SELECT sum(n_rows) FROM landing_header_check WHERE status = 'accepted' AND year = cells.year)::BIGINT AS n_rows,
       count(value) AS n_values, count(DISTINCT value) AS n_distinct, coalesce(sum(length(value)), 0)::BIGINT AS n_chars
FROM accepted_cells AS cells
GROUP BY year, column_name
