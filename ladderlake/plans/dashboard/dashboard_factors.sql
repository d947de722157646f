-- builds on: valid_picks, exact_panel
SELECT response_id, year, round(avg(f1)) / 1000 AS gdp_per_capita, round(avg(f2)) / 1000 AS social_support,
       round(avg(f3)) / 1000 AS health, round(avg(f4)) / 1000 AS freedom, round(avg(f5)) / 1000 AS generosity
FROM valid_picks JOIN exact_panel USING (country)
GROUP BY response_id, year
