-- builds on: exact_panel
SELECT year, round(avg(score)) / 1000 AS avg_score, count(*) AS n_countries FROM exact_panel GROUP BY year
