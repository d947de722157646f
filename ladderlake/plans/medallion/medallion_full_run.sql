-- builds on: delivered_reports, delivered_panel
SELECT years.year::INTEGER AS year, (SELECT count(*) FROM delivered_reports WHERE year = years.year) AS bronze_rows,
       count(country) AS silver_rows, count(*) FILTER (place <= 10) AS top_ten_rows, count(country) AS ranking_rows,
       round(avg(score)) / 1000 AS avg_happiness_score,
       round(avg(f1)) / 1000 AS avg_gdp_per_capita, round(avg(f2)) / 1000 AS avg_social_support,
       round(avg(f3)) / 1000 AS avg_health, round(avg(f4)) / 1000 AS avg_freedom,
       round(avg(f5)) / 1000 AS avg_generosity, round(avg(f6)) / 1000 AS avg_corruption
FROM range(2015, 2020) AS years(year) LEFT JOIN delivered_panel USING (year)
GROUP BY years.year
