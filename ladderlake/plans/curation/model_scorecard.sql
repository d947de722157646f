-- builds on: parsed_responses, pick_validation
WITH picks AS (
    SELECT response_id, count(*) AS n, count(*) FILTER (is_valid) AS n_valid,
           count(DISTINCT pick) FILTER (is_valid) AS n_countries
    FROM pick_validation
    GROUP BY response_id
)
SELECT llm_model, count(*) AS n_responses, count(*) FILTER (status = 'ok') AS n_usable,
       coalesce(sum(n), 0)::BIGINT AS n_picks, coalesce(sum(n_valid), 0)::BIGINT AS n_valid_picks,
       count(*) FILTER (n_countries BETWEEN 15 AND 20) AS n_in_range,
       count(*) FILTER (len(key_insights) = 5) AS n_five_insights
FROM parsed_responses LEFT JOIN picks USING (response_id)
GROUP BY llm_model
