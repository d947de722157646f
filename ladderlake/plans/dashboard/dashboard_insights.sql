-- builds on: gold_ai_insights, newest_responses
SELECT llm_model, rank, insight FROM gold_ai_insights SEMI JOIN newest_responses USING (response_id)
