-- builds on: silver_panel
SELECT country, year, happiness_rank, happiness_score FROM silver_panel
