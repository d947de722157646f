-- builds on: valid_picks, newest_responses
SELECT llm_model, country, response_id, answered_at FROM valid_picks SEMI JOIN newest_responses USING (response_id)
