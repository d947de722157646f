-- builds on: regional_panel
SELECT region, year, count(*) AS n_countries, round(avg(score)) / 1000 AS avg_happiness_score,
       round(avg(f1)) / 1000 AS avg_gdp_per_capita, round(avg(f2)) / 1000 AS avg_social_support,
       round(avg(f3)) / 1000 AS avg_health, round(avg(f4)) / 1000 AS avg_freedom,
       round(avg(f5)) / 1000 AS avg_generosity, round(avg(f6)) / 1000 AS avg_corruption
FROM regional_panel
GROUP BY region, year
