-- builds on: valid_picks, exact_panel, year_summary
SELECT llm_model, year, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
       round(avg(score)) / 1000 AS curated_avg_score, avg_score AS panel_avg_score
FROM valid_picks JOIN exact_panel USING (country) JOIN year_summary USING (year)
GROUP BY llm_model, year, avg_score
