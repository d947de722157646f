-- builds on: gold_ai_curated
SELECT response_id, year, country, happiness_score FROM gold_ai_curated
