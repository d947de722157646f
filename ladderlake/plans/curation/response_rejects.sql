-- builds on: parsed_responses
SELECT DISTINCT response_id, llm_model, answered_at, status, raw
FROM parsed_responses JOIN model_responses USING (response_id, llm_model, answered_at)
WHERE status <> 'ok'
