-- The different valid picks of each response.
-- builds on: parsed_responses, pick_validation
SELECT DISTINCT response_id, llm_model, answered_at, pick AS country
FROM pick_validation JOIN parsed_responses USING (response_id)
WHERE is_valid
