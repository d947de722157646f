-- builds on: silver_upsert
SELECT year, country, happiness_rank, happiness_score FROM silver_upsert WHERE happiness_rank <= 10
