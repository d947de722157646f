-- builds on: exact_panel, merged_panel
WITH earlier AS (
    SELECT year, country, [place, score, f1, f2, f3, f4, f5, f6] AS earlier_values FROM exact_panel
)
SELECT year, count(*) - count(earlier_values) AS n_inserted,
       count(earlier_values) FILTER (earlier_values IS DISTINCT FROM [place, score, f1, f2, f3, f4, f5, f6])
           AS n_updated,
       count(*) AS n_countries,
       (SELECT round(avg(score)) / 1000 FROM exact_panel WHERE year = merged_panel.year) AS avg_score_before,
       round(avg(score)) / 1000 AS avg_happiness_score,
       round(avg(f1)) / 1000 AS avg_gdp_per_capita, round(avg(f2)) / 1000 AS avg_social_support,
       round(avg(f3)) / 1000 AS avg_health, round(avg(f4)) / 1000 AS avg_freedom,
       round(avg(f5)) / 1000 AS avg_generosity, round(avg(f6)) / 1000 AS avg_corruption
FROM merged_panel LEFT JOIN earlier USING (year, country)
GROUP BY year
