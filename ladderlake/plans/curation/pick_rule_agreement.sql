-- builds on: parsed_responses, valid_picks, consistent_top, rank_movers
WITH roles AS (
    SELECT response_id, country IN (SELECT country FROM consistent_top) AS leads,
           country IN (SELECT country FROM rank_movers WHERE direction = 'improver') AS improves,
           country IN (SELECT country FROM rank_movers WHERE direction = 'decliner') AS declines
    FROM valid_picks
)
SELECT response_id, llm_model, count(*) FILTER (leads) AS n_leaders, count(*) FILTER (improves) AS n_improvers,
       count(*) FILTER (declines) AS n_decliners, count(*) FILTER (NOT (leads OR improves OR declines)) AS n_others
FROM parsed_responses LEFT JOIN roles USING (response_id)
WHERE status = 'ok'
GROUP BY response_id, llm_model
