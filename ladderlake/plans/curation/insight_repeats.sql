-- builds on: parsed_responses
SELECT trim(regexp_replace(lower(sentence), '[[:space:]]+', ' ', 'g'), ' ') AS insight,
       count(DISTINCT response_id) AS n_responses, count(DISTINCT llm_model) AS n_models, min(answered_at) AS first_seen
FROM (SELECT response_id, llm_model, answered_at, unnest(key_insights) AS sentence FROM parsed_responses)
WHERE insight <> ''
GROUP BY insight
HAVING n_responses > 1
