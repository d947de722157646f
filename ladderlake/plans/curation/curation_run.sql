-- builds on: gold_ai_curated, newest_responses
SELECT * EXCLUDE (response_id) FROM gold_ai_curated SEMI JOIN newest_responses USING (response_id)
