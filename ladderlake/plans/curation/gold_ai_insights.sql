-- builds on: parsed_responses
SELECT response_id, generate_subscripts(key_insights, 1) AS rank, unnest(key_insights) AS insight, llm_model
FROM parsed_responses
