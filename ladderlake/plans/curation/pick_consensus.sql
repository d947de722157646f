-- builds on: parsed_responses, valid_picks
SELECT country, count(*) AS n_responses, count(DISTINCT llm_model) AS n_models,
       count(*) / (SELECT count(*) FROM parsed_responses WHERE status = 'ok') AS share,
       max(answered_at) AS last_picked_at
FROM valid_picks
GROUP BY country
