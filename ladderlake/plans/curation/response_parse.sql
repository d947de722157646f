-- builds on: parsed_responses
SELECT * EXCLUDE (answered_at) FROM parsed_responses
