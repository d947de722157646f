-- builds on: exact_panel
SELECT year, round(avg(score)) / 1000 AS avg_happiness_score FROM exact_panel GROUP BY year
