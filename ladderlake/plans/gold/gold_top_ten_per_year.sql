-- builds on: silver_panel
SELECT year, country, happiness_rank, happiness_score FROM silver_panel WHERE happiness_rank <= 10
