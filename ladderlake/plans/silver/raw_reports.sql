-- The five raw tables as text under standard names.
SELECT 2015 AS year, country, happiness_rank, happiness_score, economy_gdp_per_capita AS gdp_per_capita,
       family AS social_support, health_life_expectancy AS health, freedom, generosity,
       trust_government_corruption AS corruption, region, residual, score_error, NULL AS score_low, NULL AS score_high
FROM raw_2015
UNION ALL
SELECT 2016, country, happiness_rank, happiness_score, economy_gdp_per_capita, family, health_life_expectancy,
       freedom, generosity, trust_government_corruption, region, residual, NULL, score_low, score_high
FROM raw_2016
UNION ALL
SELECT 2017, country, happiness_rank, happiness_score, economy__gdp_per_capita_, family, health__life_expectancy_,
       freedom, generosity, trust__government_corruption_, NULL, residual, NULL, score_low, score_high
FROM raw_2017
UNION ALL
SELECT 2018, country_or_region, overall_rank, score, gdp_per_capita, social_support, healthy_life_expectancy,
       freedom_to_make_life_choices, generosity, perceptions_of_corruption, NULL, NULL, NULL, NULL, NULL
FROM raw_2018
UNION ALL
SELECT 2019, country_or_region, overall_rank, score, gdp_per_capita, social_support, healthy_life_expectancy,
       freedom_to_make_life_choices, generosity, perceptions_of_corruption, NULL, NULL, NULL, NULL, NULL
FROM raw_2019
