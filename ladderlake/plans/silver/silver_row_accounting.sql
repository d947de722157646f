-- builds on: cleaned_reports
SELECT year::INTEGER AS year,
       count(is_valid) AS n_raw,
       count(is_valid) FILTER (name IS NULL OR score IS NULL OR place IS NULL) AS n_incomplete,
       count(*) FILTER (name IS NOT NULL AND score IS NOT NULL AND place < 1) AS n_bad_rank,
       count(*) FILTER (is_valid) - count(DISTINCT name) FILTER (is_valid) AS n_duplicate,
       count(DISTINCT name) FILTER (is_valid) AS n_kept
FROM range(2015, 2020) AS years(year) LEFT JOIN cleaned_reports USING (year)
GROUP BY year
