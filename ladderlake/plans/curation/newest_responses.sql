-- The newest usable response of each model.
-- builds on: parsed_responses
SELECT response_id, llm_model
FROM parsed_responses
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY llm_model ORDER BY answered_at DESC, response_id DESC) = 1
