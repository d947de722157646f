-- builds on: parsed_responses, valid_picks
WITH steps AS (
    SELECT response_id, llm_model,
           lag(response_id) OVER (PARTITION BY llm_model ORDER BY answered_at, response_id) AS previous_id
    FROM parsed_responses
    WHERE status = 'ok'
    QUALIFY previous_id IS NOT NULL
), sides AS (
    SELECT response_id, country, sum(side) AS sides
    FROM (
        SELECT response_id, country, 1 AS side FROM valid_picks
        UNION ALL
        SELECT steps.response_id, country, 2 FROM steps JOIN valid_picks ON valid_picks.response_id = previous_id
    )
    GROUP BY response_id, country
)
SELECT response_id, llm_model, previous_id, count(*) FILTER (sides = 3) AS n_kept,
       count(*) FILTER (sides = 1) AS n_added, count(*) FILTER (sides = 2) AS n_dropped,
       n_kept / nullif(count(country), 0) AS overlap
FROM steps LEFT JOIN sides USING (response_id)
GROUP BY response_id, llm_model, previous_id
