-- builds on: parsed_responses, valid_picks
SELECT response_id, count(country) AS n_countries
FROM parsed_responses LEFT JOIN valid_picks USING (response_id)
WHERE status = 'ok'
GROUP BY response_id
