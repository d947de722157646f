-- builds on: newest_responses, gold_ai_insights
-- builds on: dashboard_top_countries, dashboard_trends, dashboard_factors, dashboard_country_count
WITH shown AS (
    SELECT response_id, 'trends' AS dataset, year, country AS label, happiness_score AS value FROM dashboard_trends
    UNION ALL
    SELECT response_id, 'top_countries', NULL, country, avg_score FROM dashboard_top_countries
    UNION ALL
    SELECT response_id, 'factors', year, label, value
    FROM dashboard_factors
    UNPIVOT INCLUDE NULLS (value FOR label IN (gdp_per_capita, social_support, health, freedom, generosity))
    UNION ALL
    SELECT response_id, 'insights', NULL, insight, rank FROM gold_ai_insights
    UNION ALL
    SELECT response_id, 'count', NULL, NULL, n_countries FROM dashboard_country_count
)
SELECT llm_model, dataset, year, label, value FROM shown JOIN newest_responses USING (response_id)
