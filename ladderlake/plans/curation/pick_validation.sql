-- builds on: parsed_responses, exact_panel
SELECT response_id, position::INTEGER AS position, pick,
       coalesce(pick IN (SELECT country FROM exact_panel), false) AS is_valid
FROM (
    SELECT response_id, generate_subscripts(important_countries, 1) AS position, unnest(important_countries) AS pick
    FROM parsed_responses
)
