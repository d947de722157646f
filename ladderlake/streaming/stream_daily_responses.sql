-- builds on: parsed_responses
SELECT answered_at::DATE AS day, llm_model, count(*) AS n_responses, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'bad_json') AS n_bad_json, count(*) FILTER (status = 'no_object') AS n_no_object
FROM parsed_responses
GROUP BY ALL
